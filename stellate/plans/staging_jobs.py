"""Staging jobs over a folder of feed tables: each takes ``(spark, root)``
and returns the DataFrame the job produces."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import constraints as con
from stellate.operators import merge
from stellate.operators import staging as stg
from stellate.plans.pipeline import LOAD_CLOCK, Pipeline
from stellate.sources import feeds as src
from stellate.specs import FLOW_LINK, SHOPPER_FEED, B, L, NTZ, S, TS

STAGE_SALE_COLUMNS = [
    "id", "nk", "customer_number", "store_number", "article_number", "sale_date", "price", "amount",
]


def middle_batch(df: DataFrame) -> int:
    """The first delivered batch from the middle of a feed's delivery span on
    (data-derived default for batch-parametrised jobs)."""
    lo, hi = df.agg(F.min("batch_no"), F.max("batch_no")).first()
    if lo is None:
        return 0
    return int(df.where(F.col("batch_no") >= (int(lo) + int(hi)) // 2).agg(F.min("batch_no")).first()[0])


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staging customer table from every customer master write; rejected writes go to ``quarantine``."""
    pipe = Pipeline(spark, root)
    staged = pipe.stage_customers()
    pipe.materialise("quarantine", lambda: stg.quarantine_master(pipe.feed("shopper_feed"), stg.CUSTOMER_RULES))
    return staged.select("id", "nk_number", "first_name", "last_name", "created_by")


def stage_articles(spark: SparkSession, root: str) -> DataFrame:
    """Staging article table; a later NULL description overwrites text.  Rejected writes go to ``quarantine``."""
    pipe = Pipeline(spark, root)
    staged = pipe.stage_articles()
    pipe.materialise("quarantine", lambda: stg.quarantine_master(pipe.feed("product_feed"), stg.ARTICLE_RULES))
    return staged.select("id", "nk_number", "name", "description", "created_by")


def stage_stores(spark: SparkSession, root: str) -> DataFrame:
    """Staging store table; colliding names are reported, not dropped."""
    pipe = Pipeline(spark, root)
    staged = pipe.stage_stores()
    pipe.materialise("stage_store_name_collisions", lambda: store_name_report(staged))
    return staged.select("id", "nk_number", "name", "created_by")


def store_name_report(staged: DataFrame) -> DataFrame:
    """Store names held by several staged stores (exact comparison)."""
    return staged.groupBy("name").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sort_array(F.collect_list("nk_number")).alias("store_numbers"),
    ).where("stores > 1")


def stage_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staging sale table: resolved numbers, last-write measures, first-write date."""
    staged = Pipeline(spark, root).stage().sales
    return staged.select(*STAGE_SALE_COLUMNS, "created_by")


def stage_sales_through_batch(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Staging after every batch up to ``batch``, loaded incrementally: the
    state after ``batch - 1`` plus batch ``batch`` alone."""
    if batch is None:
        batch = middle_batch(src.read_feed(spark, root, "sale_feed"))
    earlier = Pipeline(spark, root, max_batch=batch - 1)
    before = earlier.stage()
    now = Pipeline(spark, root, store=earlier.store, max_batch=batch)
    return now.stage_batch(before).sales.select(*STAGE_SALE_COLUMNS)


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct rejected feed row with the first failed rule."""
    _, quarantine = Pipeline(spark, root).stage_with_quarantine()
    return quarantine.select(*stg.QUARANTINE_COLUMNS)


def unresolved_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale numbers none of whose writes is applied."""
    pipe = Pipeline(spark, root)
    customers, stores, articles = pipe.masters()
    resolved = pipe.resolved_sales(customers, stores, articles)
    per_write = resolved.select(
        "nk", "seq",
        stg.sale_applied().alias("ok"),
        F.col("id_customer").isNull().alias("mc"),
        F.col("id_store").isNull().alias("ms"),
        F.col("id_article").isNull().alias("ma"),
    )
    # Few writes share a sale number: counting in maps before the shuffle would hold nearly all of them in memory.
    per_nk = per_write.repartition("nk").groupBy("nk").agg(
        F.size(F.collect_set("seq")).cast("long").alias("writes"),
        F.max("seq").alias("last_seq"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.bool_or("mc").alias("missing_customer"),
        F.bool_or("ms").alias("missing_store"),
        F.bool_or("ma").alias("missing_article"),
    )
    return per_nk.where("any_ok = 0").select(
        "nk", "writes", "last_seq", "missing_customer", "missing_store", "missing_article"
    )


def sale_writes_net_effect(spark: SparkSession, root: str) -> DataFrame:
    """Net effect of all writes per sale number, without validation."""
    net = merge.net_effect(
        src.read_feed(spark, root, "sale_feed"), "nk", "seq",
        ["customer_number", "store_number", "article_number", "price", "amount", "created_by"],
        ["sale_date"], writes_col="writes",
    )
    return net.select(
        "nk", "customer_number", "store_number", "article_number", "sale_date",
        "price", "amount", "created_by", "writes",
    )


def upsert_by_key(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Merge one delivery batch into the staging article table."""
    feed = src.read_feed(spark, root, "product_feed")
    if batch is None:
        batch = middle_batch(feed)
    pipe = Pipeline(spark, root, max_batch=batch - 1)
    target = pipe.stage_articles()
    todays = feed.where(F.col("batch_no") == F.lit(batch))
    merged = stg.stage_master_increment(target, todays, stg.ARTICLE_RULES)
    return merged.select("id", "nk_number", "name", "description", "created_by")


def assign_surrogate_ids(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Ids for customers first seen in one batch, above the existing maximum."""
    feed = src.read_feed(spark, root, "shopper_feed")
    if batch is None:
        batch = middle_batch(feed)
    existing = Pipeline(spark, root, max_batch=batch - 1).stage_customers()
    applied = feed.where((F.col("batch_no") == F.lit(batch)) & stg.CUSTOMER_RULES.applied())
    first = applied.groupBy("nk_number").agg(F.min("seq").alias("_first_seq"))
    new = first.join(existing.select("nk_number"), "nk_number", "left_anti")
    start = merge.max_id(existing)
    return merge.assign_ids(new.withColumn("id", F.lit(None).cast("long")), ["_first_seq"], start=start).select(
        "nk_number", "id"
    )


def apply_column_defaults(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Link rows supplied without their audit and flag columns, completed
    with the declared defaults."""
    links = src.read_catalog(spark, root, "flow_link").select("id", "id_dag", "id_task", "nk", "airflow_conn", "config")
    declared = [
        ("id", L, None), ("id_dag", L, None), ("id_task", L, None), ("nk", S, None),
        ("airflow_conn", S, None), ("config", S, None), ("active", B, True),
        ("created_at", TS, "now"), ("created_by", S, "admin"), ("changed_at", NTZ, None), ("changed_by", S, None),
    ]
    assert [c for c, _, _ in declared][:6] == FLOW_LINK.names[:6]
    return merge.apply_defaults(links, declared, now)


SEED_CUSTOMERS = [
    (1000000001, "Orla", "Venmark", "seed"),
    (1000000002, "Tibo", "Sarnek", "seed"),
]


def literal_rows_source(spark: SparkSession, root: str, rows=SEED_CUSTOMERS) -> DataFrame:
    """Customer writes plus literal seed rows cast to the feed's types."""
    cols = ["nk_number", "first_name", "last_name", "created_by"]
    feed = src.read_feed(spark, root, "shopper_feed").select(*cols)
    shape = SHOPPER_FEED
    literal = src.values_source(spark, rows, type(shape)([shape[c] for c in cols]))
    return feed.unionByName(literal)


def integer_series(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery day over the sale feed's batch span, gaps included."""
    lo, hi = src.read_feed(spark, root, "sale_feed").agg(F.min("batch_no"), F.max("batch_no")).first()
    if lo is None:
        return src.series(spark, 1, 0)
    return src.series(spark, int(lo), int(hi))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Store numbers, store names and customer numbers written by several rows."""
    outlet = src.read_feed(spark, root, "outlet_feed")
    shopper = src.read_feed(spark, root, "shopper_feed")
    return (
        con.check_unique(outlet, ["nk_number"], "outlet_feed")
        .unionByName(con.check_unique(outlet, ["name"], "outlet_feed"))
        .unionByName(con.check_unique(shopper, ["nk_number"], "shopper_feed"))
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with NULL in required columns."""
    parts = [
        ("sale_feed", ["price", "sale_date"]),
        ("shopper_feed", ["first_name", "last_name"]),
        ("product_feed", ["name"]),
    ]
    out = None
    for name, cols in parts:
        hits = con.check_not_null(src.read_feed(spark, root, name), cols, "seq", name)
        out = hits if out is None else out.unionByName(hits)
    return out


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Texts over their declared length, trailing blanks aside."""
    return (
        con.check_length(src.read_feed(spark, root, "shopper_feed"), {"first_name": 255, "last_name": 255}, "seq", "shopper_feed")
        .unionByName(con.check_length(src.read_feed(spark, root, "product_feed"), {"name": 255, "description": 255}, "seq", "product_feed"))
        .unionByName(con.check_length(src.read_catalog(spark, root, "flow_step"), {"cmd": 1025}, "id", "flow_step"))
    )


def customer_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """First and last names held by several staged customers."""
    staged = Pipeline(spark, root).stage_customers()
    names = staged.select(
        "nk_number",
        F.explode(F.array(
            F.struct(F.lit("first_name").alias("name_column"), F.col("first_name").alias("name")),
            F.struct(F.lit("last_name").alias("name_column"), F.col("last_name").alias("name")),
        )).alias("n"),
    )
    return names.groupBy("n.name_column", "n.name").agg(
        F.count(F.lit(1)).alias("customers"), F.min("nk_number").alias("min_nk")
    ).where("customers > 1")


def store_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Store names held by several staged stores."""
    return store_name_report(Pipeline(spark, root).stage_stores())


def late_sale_arrivals(spark: SparkSession, root: str, late_days: int = 2) -> DataFrame:
    """Per delivery batch: writes, late writes and the oldest sale date."""
    feed = src.read_feed(spark, root, "sale_feed").select("seq", "batch_no", "sale_date", "received_at")
    late = F.col("sale_date").isNotNull() & (
        F.unix_micros("received_at") - F.unix_micros("sale_date") > F.lit(late_days * 86_400_000_000)
    )
    writes = feed.dropDuplicates(["seq"])
    return writes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(F.when(late, 1)).alias("late_writes"),
        F.min("sale_date").alias("oldest_sale_date"),
    )


def publish_table_version(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales written as a new table version and read back."""
    pipe = Pipeline(spark, root)
    staged = pipe.stage().sales.select(*STAGE_SALE_COLUMNS)
    version = pipe.store.write(staged, "published_stage_sale")
    try:
        pipe.store.write(staged, "published_stage_sale", version)
    except FileExistsError:
        pass
    else:
        raise RuntimeError("an existing table version was overwritten")
    return pipe.store.read("published_stage_sale", version)


def ingest_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four feeds exposed as ``src_*`` views after a schema check."""
    return src.import_tables(spark, root)


def extract_source_partitioned(spark: SparkSession, root: str, column: str = "seq", slices: int = 8) -> DataFrame:
    """The sale feed read in parallel slices of an integer column."""
    return src.extract_partitioned(lambda: src.read_feed(spark, root, "sale_feed"), column, slices)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per feed, delivery batch and reason."""
    _, quarantine = Pipeline(spark, root).stage_with_quarantine()
    batches = None
    for feed in ("shopper_feed", "product_feed", "outlet_feed", "sale_feed"):
        part = src.read_feed(spark, root, feed).select(F.lit(feed).alias("feed"), "seq", "batch_no").dropDuplicates(["seq"])
        batches = part if batches is None else batches.unionByName(part)
    return (
        quarantine.join(batches, ["feed", "seq"])
        .groupBy("feed", "batch_no", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
