"""Sources: scans of stored tables, allow-listed imports, literal rows,
integer series, named views and partitioned extraction from other systems.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.specs import CATALOG_SCHEMAS, FEED_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Full scan of a parquet table, with its declared schema when given.

    Reading with the declared schema keeps column types fixed whatever the
    writer did; filters and projections applied later still reach the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the four source feeds, read with its declared schema."""
    return read_table(spark, table_path(root, name), FEED_SCHEMAS[name])


def read_catalog(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the job catalog tables, read with its declared schema."""
    return read_table(spark, table_path(root, name), CATALOG_SCHEMAS[name])


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema recorded in the files (footer only; no rows are read)."""
    return spark.read.parquet(path).schema


def same_shape(a: T.StructType, b: T.StructType) -> bool:
    """Equal column names and types, in order (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def import_tables(
    spark: SparkSession,
    root: str,
    only: Sequence[str] = ("shopper_feed", "product_feed", "outlet_feed", "sale_feed"),
    prefix: str = "src_",
    declared: dict[str, T.StructType] | None = None,
) -> DataFrame:
    """Expose an allow-list of source tables as temp views ``prefix + name``.

    A table whose stored column names and types differ from its declared
    schema is refused: it is reported with ``schema_ok`` false and no view is
    registered.  Tables outside the allow-list are never opened.  Returns one
    row per listed table with its row count (parquet counts come from file
    metadata, so this does not scan the data).
    """
    declared = declared or {**FEED_SCHEMAS, **CATALOG_SCHEMAS}
    rows = []
    for name in only:
        path = table_path(root, name)
        ok = name in declared and same_shape(stored_schema(spark, path), declared[name])
        df = read_table(spark, path, declared.get(name))
        count = df.count()
        if ok:
            named_view(df, prefix + name)
        else:  # nor may a view of an earlier import stay
            spark.catalog.dropTempView(prefix + name)
        rows.append((name, prefix + name, count, ok))
    out = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("local_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_ok", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out)


def values_source(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """Literal rows as a typed relation.

    Values are cast to the declared types; a value that cannot be cast is an
    error, never a silent null.  Text is kept exactly as given.
    """
    rows = [tuple(r) for r in rows]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    as_text = [tuple(None if v is None else str(v) for v in r) for r in rows]
    raw = spark.createDataFrame(as_text, text)
    typed = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    checks = raw.select(*[
        (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name)
        for f in schema.fields
    ])
    failed = F.lit(False)
    for f in schema.fields:
        failed = failed | F.col(f.name)
    bad = checks.where(failed)
    if rows and bad.limit(1).count() > 0:
        raise ValueError("literal rows hold values that do not fit the declared types")
    return typed


def series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """Integers from ``lo`` to ``hi``, both ends included (64-bit)."""
    if lo is None or hi is None or hi < lo:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(lo, hi + 1).select(F.col("id").alias(name))


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a named query over ``df``; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """Predicates splitting an integer column into ``slices`` ranges.

    The first range also takes NULLs and everything below ``lower``; the last
    takes everything from its start upwards, so no row is lost or repeated
    even when the bounds were sampled before new rows arrived.
    """
    slices = max(1, int(slices))
    if slices == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max(1, (upper - lower) // slices)
    bounds = [lower + stride * i for i in range(1, slices)]
    bounds = sorted(set(b for b in bounds if b <= upper))
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def extract_partitioned(
    load: Callable[[], DataFrame],
    column: str,
    slices: int,
    load_slices: Callable[[list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Read a whole source table in parallel slices of an integer column.

    ``load`` returns the source relation (for example ``spark.read.jdbc`` or
    a parquet scan); its bounds are sampled with one pushed-down min/max
    query.  ``load_slices``, when given, reads all predicates at once as one
    partition each (``spark.read.jdbc(url, table, predicates=...)``);
    otherwise each predicate filters ``load()`` and the slices are unioned.
    """
    src = load()
    lo, hi = src.agg(F.min(column), F.max(column)).first()
    if lo is None:
        preds = ["1 = 1"]
    else:
        preds = slice_predicates(column, int(lo), int(hi), slices)
    if load_slices is not None:
        return load_slices(preds)
    parts = [load().where(p) for p in preds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
