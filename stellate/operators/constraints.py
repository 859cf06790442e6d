"""Constraint checks: unique keys, required columns and declared lengths.

Each returns its violations as a DataFrame; ``raise_if_any`` turns them into
an error, as a database aborts the whole statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]):
    """True when any of ``cols`` is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_unique(df: DataFrame, cols: Sequence[str], table_name: str = "") -> DataFrame:
    """Key values held by two or more rows.

    Rows with a NULL in any key column never collide.  ``key_value`` is the
    key columns as text joined by ``|``; ``occurrences`` counts rows,
    repeated rows included.  Counting is a map-side-combined aggregate, so a
    hot value costs no more than a cold one.
    """
    cols = list(cols)
    present = df.where(~any_null(cols))
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return (
        present.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(cols)).alias("key_columns"),
            text.alias("key_value"),
            F.col("occurrences").cast("long"),
        )
    )


def require_unique(df: DataFrame, cols: Sequence[str], table_name: str) -> None:
    """Raise when two rows share a key.

    Equal keys have equal hashes, which are shorter than keys of text.  So hashes are counted first, and
    the keys themselves only if a hash occurs twice.
    """
    hashes = df.where(~any_null(cols)).groupBy(F.xxhash64(*cols).alias("hash")).count()
    if not hashes.where("count > 1").isEmpty():
        raise_if_any(check_unique(df, cols, table_name), f"{table_name} {', '.join(cols)} unique")


def _unpivot_columns(df: DataFrame, id_col: str, cols: Sequence[str], cond, value) -> DataFrame:
    """One row per (row, column) for which ``cond(column)`` holds."""
    entries = F.array(*[
        F.when(cond(F.col(c)), F.struct(F.lit(c).alias("column_name"), value(F.col(c)).alias("v")))
        for c in cols
    ])
    return (
        df.select(F.col(id_col).alias("_id"), F.explode(F.array_compact(entries)).alias("_e"))
        .select("_id", "_e.column_name", "_e.v")
    )


def check_not_null(df: DataFrame, cols: Sequence[str], id_col: str, table_name: str = "") -> DataFrame:
    """Rows whose required columns hold NULL: one row per (row id, column);
    identical repeated rows count once."""
    hits = _unpivot_columns(df, id_col, cols, lambda c: c.isNull(), lambda c: F.lit(None))
    return hits.select(
        F.lit(table_name).alias("table_name"),
        F.col("_id").alias(id_col),
        "column_name",
    ).distinct()


def too_long(col, limit: int):
    """True when a string exceeds ``limit`` characters after trailing blanks
    are removed (excess made only of blanks is allowed).  NULL never fails."""
    return F.coalesce(F.length(F.rtrim(col)) > F.lit(limit), F.lit(False))


def check_length(df: DataFrame, limits: dict[str, int], id_col: str, table_name: str = "") -> DataFrame:
    """Strings over their declared length: one row per (row id, column) with
    the full length, trailing blanks included.  Lengths count characters."""
    entries = F.array(*[
        F.when(too_long(F.col(c), n), F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
        for c, n in limits.items()
    ])
    return (
        df.select(F.col(id_col).alias("row_id"), F.explode(F.array_compact(entries)).alias("_e"))
        .select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            F.col("_e.column_name").alias("column_name"),
            F.col("_e.length").cast("int").alias("length"),
        )
        .distinct()
    )


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Abort when a check found anything (one bounded fetch)."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValueError(f"{what} violated: {[r.asDict() for r in sample]}")
