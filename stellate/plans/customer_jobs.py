"""Jobs about customers: how many are active in each store, who was probably entered twice, and erasing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators import history
from stellate.operators.similar_names import earlier_records, plain_name
from stellate.plans.erasure import erase
from stellate.plans.pipeline import LOAD_CLOCK, Pipeline
from stellate.plans.warehouse_jobs import NightlyJob
from stellate.session import run_folder
from stellate.sources.versions import TableStore
from stellate.specs import FACT_COLUMNS

SKETCH_BITS = 12  # about 1.6 % standard error; small counts are exact
MONTHS = 12


def customer_summaries(facts: DataFrame) -> DataFrame:
    """One sketch of the customers of each store, day and delivery batch.

    ``facts`` are the sales that batches brought, with ``from_batch``.  A later batch appends its own
    rows, and nobody rereads earlier facts: sketches of one day are merged when they are used.
    """
    return facts.groupBy("from_batch", "id_store", "id_dim_date").agg(F.hll_sketch_agg("id_customer", SKETCH_BITS).alias("customers"))


def active_customers(summaries: DataFrame) -> DataFrame:
    """Estimated customers of each store in the twelve months up to each month, from summaries alone.

    A store has a row for every month from its first fact to the last month of any store.
    """
    month = F.floor(F.col("id_dim_date") / 10000) * 12 + F.floor(F.col("id_dim_date") / 100) % 100 - 1
    monthly = summaries.groupBy("id_store", month.cast("int").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("int")
    months = monthly.groupBy("id_store").agg(F.explode(F.sequence(F.min("month"), last)).alias("month"))
    past = monthly.withColumn("month", F.explode(F.sequence(F.col("month"), F.col("month") + MONTHS - 1)))
    found = past.groupBy("id_store", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    return months.join(found, ["id_store", "month"], "left").select(
        F.col("id_store").alias("id_dim_store"),
        F.format_string("%04d/%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1).alias("yearmonth"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def active_customers_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Estimated customers of each store over the past twelve months, for every month.

    Counts all facts that any delivery batch has produced, also those that a sale has left behind.
    """
    pipe = Pipeline(spark, root)
    customers, stores, articles = pipe.masters()
    states = history.sale_states(pipe.resolved_sales(customers, stores, articles)).where("id_dim_date IS NOT NULL")
    return active_customers(pipe.materialise("customer_summary", lambda: customer_summaries(states)))


def probable_duplicate_customers(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Customers entered within ``days`` delivery batches after one with a name at most two edits away.

    Case, accents and extra blanks make no difference.
    """
    staged = Pipeline(spark, root).stage_customers()
    return earlier_records(staged.select(
        "id", "nk_number", F.col("first_batch").alias("batch"), plain_name(F.col("first_name"), F.col("last_name")).alias("name")), days)


def erase_customers(spark: SparkSession, root: str, numbers: DataFrame | None = None) -> DataFrame:
    """The fact after customers were erased from the warehouse that the nightly job has loaded.

    ``numbers`` has their ``nk_number``; without it, every customer whose number is divisible by 8 goes.
    """
    store = TableStore(spark, run_folder(spark, "nightly"))
    NightlyJob(spark, root, store, LOAD_CLOCK).run()
    if numbers is None:
        numbers = store.read("stage_customer").where("nk_number % 8 = 0")
    erase(store, numbers)
    return store.read_published("star", "fact_sale").select(*FACT_COLUMNS)
