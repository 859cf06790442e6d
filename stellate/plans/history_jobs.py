"""Jobs that need the past: sales with the names that were valid at their time, reported
totals as they were when a month closed, and sales that arrived before their masters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import history
from stellate.operators import staging as stg
from stellate.plans.pipeline import Pipeline
from stellate.plans.report_jobs import yearmonth_of_key

FIRST_DELIVERY = date(2003, 7, 1)  # the day of delivery batch 0


def load_star_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Every dated sale with the names of its customer, article and store at its time.

    The dimensions keep every version of their records, and the fact refers to the versions that
    applied at the sale's date.  A name changed later never changes an earlier sale.
    """
    pipe = Pipeline(spark, root)
    staging = pipe.stage()
    versions = [
        pipe.materialise(name, lambda: history.master_versions(pipe.feed(rules.feed), rules))
        for name, rules in (
            ("dim_customer_version", stg.CUSTOMER_RULES), ("dim_article_version", stg.ARTICLE_RULES),
            ("dim_store_version", stg.STORE_RULES))]
    fact = pipe.materialise("fact_sale_version", lambda: history.at_sale_date(staging.sales, *versions).select(
        "nk", "customer_version", F.col("customer_first_name").alias("first_name"), F.col("customer_last_name").alias("last_name"),
        "article_version", "article_name", F.col("article_description").alias("description"), "store_version", "store_name"))
    pipe.store.publish("star_with_history", {name: pipe.written[name] for name in pipe.written if name.endswith("_version")})
    return fact


def _sale_states(pipe: Pipeline) -> DataFrame:
    customers, stores, articles = pipe.masters()
    return history.sale_states(pipe.resolved_sales(customers, stores, articles))


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """Each month's total when it closed, with the delivery batch of its last day, and now.

    One pass over all states of the sales gives both: a state counts for the close of its month
    if it held after that batch.
    """
    states = _sale_states(Pipeline(spark, root)).where(F.col("id_dim_date").isNotNull())
    day = F.to_date(F.col("id_dim_date").cast("string"), "yyyyMMdd")
    close = F.date_diff(F.last_day(day), F.lit(FIRST_DELIVERY))
    present = F.col("until_batch").isNull()
    closing = (F.col("from_batch") <= close) & (present | (close < F.col("until_batch")))
    held = F.array_compact(F.array(F.when(closing, "closed"), F.when(present, "final")))
    facts = states.withColumn("at", F.explode(held)).groupBy("at", *history.FACT_PARTS).agg(F.max_by("value", "staged").alias("value"))

    def total(at: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("at") == at, F.col("value"))), F.lit(0))

    return facts.groupBy(yearmonth_of_key("id_dim_date").alias("yearmonth")).agg(
        F.count_if(F.col("at") == "closed").alias("closed_facts"), total("closed").alias("closed_value"),
        F.count_if(F.col("at") == "final").alias("final_facts"), total("final").alias("final_value"),
        (total("final") - total("closed")).alias("restated"))


def fact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery batch changed in the sale fact, for copies that follow it.

    Applied in the order of the batches to an empty table, the changes give the fact.
    """
    pipe = Pipeline(spark, root)
    states = pipe.materialise("sale_state", lambda: _sale_states(pipe))
    return pipe.materialise("fact_change", lambda: history.fact_changes(states))


def recover_quarantined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales, where a write waits until its customer, store and article are staged.

    What waits for ever, or has no price, stays in the quarantine table.
    """
    pipe = Pipeline(spark, root)
    customers, stores, articles = pipe.masters()
    resolved = pipe.materialise("resolved_sale_writes", lambda: stg.resolve_sale_writes(
        pipe.feed("sale_feed"), customers, stores, articles, wait=True))
    sales = pipe.materialise("stage_sale", lambda: stg.stage_waiting_sales(resolved))
    pipe.quarantine(resolved)
    return sales.select(
        "nk", "customer_number", "store_number", "article_number", "sale_date", "price", "amount",
        F.col("staged_batch").cast("int").alias("staged_batch"), "recovered")
