"""Reports that watch the loads: what each delivery brought, and what became of
every sale on its way into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.keys import date_key, time_key
from stellate.operators import staging as stg
from stellate.operators import warehouse as wh
from stellate.plans.pipeline import LOAD_CLOCK, Pipeline
from stellate.plans.staging_jobs import sale_writes_net_effect


def loaded_facts_by_batch(resolved: DataFrame) -> DataFrame:
    """Fact rows that loading each delivery batch writes: ``(batch_no, loaded)``.

    A sale written in a batch has the numbers of its last and the date of its first
    applied write up to that batch.  Numbers and dimension ids correspond one to
    one, so distinct numbers, days and minutes are distinct fact keys.
    """
    per_batch = resolved.where(stg.sale_applied()).groupBy("nk", "batch_no").agg(
        F.max(F.struct("seq", "customer_number", "article_number", "store_number")).alias("last"),
        F.min(F.struct("seq", "sale_date")).alias("first"),
    )
    so_far = Window.partitionBy("nk").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_batch.select("batch_no", F.max("last").over(so_far).alias("last"), F.min("first").over(so_far).alias("first"))
    dated = states.where(F.col("first.sale_date").isNotNull())
    return dated.groupBy("batch_no").agg(F.count_distinct(
        "last.customer_number", "last.article_number", "last.store_number",
        date_key("first.sale_date"), time_key("first.sale_date")).alias("loaded"))


def star_row_counts_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered, staged, quarantined and loaded into the fact, per delivery batch."""
    pipe = Pipeline(spark, root)
    customers, stores, articles = pipe.masters()
    resolved = pipe.materialise("resolved_sale_writes", lambda: pipe.resolved_sales(customers, stores, articles))
    writes = resolved.select(F.lit("sale_feed").alias("feed"), "seq", "batch_no", stg.sale_applied().alias("applied"))
    for rules in (stg.CUSTOMER_RULES, stg.ARTICLE_RULES, stg.STORE_RULES):
        writes = writes.unionByName(pipe.feed(rules.feed).select(
            F.lit(rules.feed).alias("feed"), "seq", "batch_no", rules.applied().alias("applied")))
    delivered = writes.dropDuplicates(["feed", "seq"]).groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("applied").alias("staged"))
    return delivered.join(loaded_facts_by_batch(resolved), "batch_no", "left").select(
        F.col("batch_no").cast("int").alias("batch_no"), "delivered", "staged",
        (F.col("delivered") - F.col("staged")).alias("quarantined"), F.coalesce("loaded", F.lit(0)).alias("loaded"))


def reconcile_sales_with_fact(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """What became of every delivered sale and its value, per store and outcome.

    A sale is ``rejected`` (none of its writes was staged), ``undated``, ``replaced``
    (another sale holds its fact key) or ``loaded``.
    """
    pipe = Pipeline(spark, root)
    staging = pipe.stage()
    grain = pipe.grain(staging, pipe.load_dimensions(staging, now))
    won = wh.fact_rows(grain, now).select(F.col("_sale_id").alias("id"), F.lit(True).alias("won"), "value")
    staged = staging.sales.select("id", "nk", "sale_date").join(won, "id", "left")
    outcome = (
        F.when(F.col("id").isNull(), "rejected").when(F.col("sale_date").isNull(), "undated")
        .when(F.col("won").isNull(), "replaced").otherwise("loaded")
    )
    delivered = sale_writes_net_effect(spark, root).select("nk", "store_number", "price")
    return delivered.join(staged, "nk", "left").groupBy("store_number", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.coalesce("price", F.lit(0))).alias("source_value"),
        F.sum(F.coalesce("value", F.lit(0))).alias("fact_value"),
    )
