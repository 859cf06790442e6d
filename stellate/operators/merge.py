"""Keyed writes on plain parquet tables: surrogate ids, upserts, the net
effect of successive writes, declared defaults and scalar lookups.

Spark has no MERGE, identity columns or primary keys on parquet, so each of
these is one or two distributed DataFrame steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.operators import skew
from stellate.operators.constraints import any_null
from stellate.session import cut_plan, shuffle_partitions


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Highest id of a table, 0 when it is empty (one scalar aggregate)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


# Columns of a table whose rows lie in the order of their ids: the partition that wrote a row, and its position there.
PLACED = ["_pid", "_pos"]


def place_rows(rows: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Sort ``rows`` over all partitions and add the columns ``PLACED``, from which ``number_rows`` makes ids.

    ``order_by`` must be unique per row.  The result has to be written as a table before its rows are
    numbered: range bounds are sampled, so a recomputation must never see different bounds.
    """
    order_by = _cols(order_by)
    pid = F.spark_partition_id()
    placed = rows.repartitionByRange(partitions or shuffle_partitions(rows.sparkSession), *order_by).sortWithinPartitions(*order_by)
    return placed.withColumns(dict(zip(PLACED, [pid, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)])))


def number_rows(placed: DataFrame, start: int = 0, id_col: str = "id") -> DataFrame:
    """Replace the columns ``PLACED`` of a written table by ids ``start + 1, start + 2, ...``, the first column.

    A row's id is its position plus the number of rows in all earlier partitions; those counts
    read one column of the table, are one row per partition and are broadcast.
    """
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-partition window and
    # a broadcast are safe whatever the data size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return placed.join(F.broadcast(offsets), "_pid").select(
        (F.lit(int(start)) + F.col("_off") + F.col("_pos") + 1).cast("long").alias(id_col),
        *[c for c in placed.columns if c not in PLACED],
    )


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    start: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Give ``rows`` ids ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must be unique per row.  A global ``row_number`` would move
    every row into one task; instead the rows are placed in their order (see ``place_rows``), written
    as a table and numbered when this is read.  The ids do not depend on how the input was partitioned or ordered.
    """
    others = [c for c in rows.columns if c != id_col]
    return number_rows(cut_plan(place_rows(rows.select(*others), order_by, partitions), "ids"), start, id_col)


def check_key_unique(df: DataFrame, key: Sequence[str], what: str = "source") -> None:
    """Raise when a non-null key occurs twice (a repeated upsert source key)."""
    key = _cols(key)
    dup = (
        df.where(~any_null(key))
        .groupBy(*key).count().where("count > 1").limit(1).collect()
    )
    if dup:
        raise ValueError(f"{what} key {key} repeated: {dup[0].asDict()}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] | str,
    update_cols: Sequence[str],
    order_by: Sequence[str] | None = None,
    id_col: str = "id",
    insert_defaults: dict[str, Column] | None = None,
    source_unique: bool = False,
) -> DataFrame:
    """Insert new keys, overwrite ``update_cols`` of matched keys, keep the rest.

    * A matched row takes the source value of every update column, even when
      it is NULL (no ``coalesce``), and keeps its id and all other columns.
    * A target row missing from the source is returned unchanged.
    * A new key gets the source values, ``insert_defaults`` for columns the
      source lacks, and a fresh id above the target's maximum, numbered in
      ``order_by`` order (default: the key).
    * A key repeated in the source is an error (checked unless the caller
      guarantees uniqueness with ``source_unique``).

    The source is written as a table first, so its size is known.  A daily batch is
    broadcast, and the target only scanned: once for its keys, to find the new ones, and once
    for its rows.  A large source is joined to the target once, both sides are shuffled, and the outcome is
    written before new keys are told from known ones.  Only new keys are numbered.
    """
    key = _cols(key)
    insert_defaults = insert_defaults or {}
    if not source_unique:
        check_key_unique(source, key)
    source = cut_plan(source, "upsert")

    def incoming(c: str, prefix: str = "") -> Column:
        """The value that the source has for a column of the target."""
        value = F.col(prefix + c) if c in source.columns else insert_defaults.get(c, F.lit(None))
        return value.cast(target.schema[c].dataType)

    order = _cols(order_by or key)
    order += [k for k in key if k not in order]
    if skew.size_in_bytes(source) > skew.BROADCAST_BYTES:
        rows = source.select(F.lit(True).alias("_in_s"), *[F.col(c).alias(f"_s_{c}") for c in source.columns])
        same = F.lit(True)
        for k in key:
            same = same & (F.col(k) == F.col(f"_s_{k}"))
        old = F.col("_in_t").isNotNull()
        both = cut_plan(target.withColumn("_in_t", F.lit(True)).join(rows, same, "full_outer").select(
            "_in_t",
            *[F.when(~old | F.col("_in_s") if c in update_cols else ~old, incoming(c, "_s_")).otherwise(F.col(c)).alias(c)
              for c in target.columns],
            *[F.when(~old, F.col(f"_s_{c}")).alias(f"_order_{c}") for c in order]), "upsert")
        kept, new = both.where("_in_t").select(*target.columns), both.where("_in_t IS NULL").drop("_in_t")
        numbered = assign_ids(new, [f"_order_{c}" for c in order], start=max_id(target, id_col), id_col=id_col)
        return kept.unionByName(numbered.select(*target.columns))

    updated = [c for c in update_cols if c in source.columns]
    updates = source.select(*key, F.lit(True).alias("_in_s"), *[F.col(c).alias(f"_s_{c}") for c in updated])
    kept = target.join(updates, key, "left").select(*[
        F.when(F.col("_in_s"), incoming(c, "_s_")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in target.columns
    ])

    known = target.select(*key).join(source.select(*key), key, "left_semi")
    new = source.join(known, key, "left_anti").select(
        *[incoming(c).alias(c) for c in target.columns], *[F.col(c).alias(f"_order_{c}") for c in order])
    numbered = assign_ids(new, [f"_order_{c}" for c in order], start=max_id(target, id_col), id_col=id_col)
    return kept.unionByName(numbered.select(*target.columns))


def net_effect(
    writes: DataFrame,
    key: Sequence[str] | str,
    seq: str,
    last_cols: Sequence[str],
    first_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
    writes_col: str | None = None,
) -> DataFrame:
    """Net effect of successive writes per key, as if upserted one by one.

    Columns in ``last_cols`` come from the write with the highest ``seq``
    (NULLs included); insert-only ``first_cols`` from the write with the
    lowest.  ``order_cols`` plus ``seq`` of the earliest write are returned as
    ``_first_<col>`` for id ordering.  ``writes_col`` names a column for the
    number of distinct writes.  ``max_by``/``min_by`` are ordinary
    aggregates with map-side partial aggregation, so repeated identical
    writes and hot keys cost nothing extra; one shuffle on the key.
    """
    key = _cols(key)
    aggs = [F.max_by(F.struct(*last_cols), F.col(seq)).alias("_last")]
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), F.col(seq)).alias("_first"))
    if order_cols:
        aggs.append(F.min(F.struct(*order_cols, seq)).alias("_order"))
    if writes_col:
        aggs.append(F.count_distinct(seq).alias(writes_col))
    grouped = writes.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key]
    cols += [F.col(f"_last.{c}").alias(c) for c in last_cols]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    if order_cols:
        cols += [F.col(f"_order.{c}").alias(f"_first_{c}") for c in [*order_cols, seq]]
    if writes_col:
        cols.append(F.col(writes_col))
    return grouped.select(*cols)


def apply_defaults(
    df: DataFrame,
    columns: Sequence[tuple[str, T.DataType, object]],
    now: datetime | None = None,
) -> DataFrame:
    """Complete rows supplied with only some columns.

    ``columns`` lists the declared table columns as ``(name, type, default)``.
    A column present in ``df`` is copied and cast to its type, NULLs kept; an
    omitted column gets its default (``"now"`` means the load clock).
    """
    out = []
    for name, dtype, default in columns:
        if name in df.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        elif default == "now":
            out.append(F.lit(now).cast(dtype).alias(name))
        else:
            out.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*out)


def update_from_lookup(df: DataFrame, col: str, lookup: DataFrame, value_col: str) -> DataFrame:
    """Set ``col`` on every row to the single value of ``lookup``.

    No lookup row gives NULL; several rows are an error.  The lookup runs
    once as an uncorrelated scalar subquery.
    """
    dtype = df.schema[col].dataType if col in df.columns else lookup.schema[value_col].dataType
    return df.withColumn(col, lookup.select(value_col).scalar().cast(dtype))
