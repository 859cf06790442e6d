"""Reports over the star schema: star joins, totals by month and store or by
season and day part, best sellers per year, approximate distinct customers
and value percentiles, and fact rows without a calendar row.

Aggregations run before joins wherever the result allows, so dimension
lookups see one row per group instead of one per fact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions import calendar as cal
from stellate.operators.companions import companions
from stellate.operators.forecast import forecast_months
from stellate.operators.skew import lookup_joins
from stellate.operators.warehouse import GRAIN_IDS, GRAIN_VALUES, grain_key
from stellate.plans.pipeline import LOAD_CLOCK
from stellate.plans.warehouse_jobs import _sale_date_span, fact_from_feeds, pipe_dims
from stellate.session import cut_plan, shuffle_partitions
from stellate.specs import WALK_IN_CUSTOMER


def yearmonth_of_key(date_key) -> F.Column:
    """``yyyy/MM`` of an integer ``yyyyMMdd`` key."""
    d = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.format_string("%04d/%02d", F.floor(d / 10000).cast("int"), F.pmod(F.floor(d / 100), F.lit(100)).cast("int"))


def _star(spark: SparkSession, root: str, now: datetime):
    pipe, staging, fact = fact_from_feeds(spark, root, now)
    customer, article, store = pipe_dims(pipe)
    return pipe, staging, fact, customer, article, store


def fact_sale_enriched(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Each fact row with its customer, article, store, date and time labels."""
    pipe, staging, fact, customer, article, store = _star(spark, root, now)
    lo, hi = _sale_date_span(staging.sales)
    dates = cal.dim_date(spark, lo, hi).select(
        F.col("id").cast("int").alias("_d"), "yearmonth", "weekdayname", "period"
    )
    times = cal.dim_time(spark).select(F.col("id").cast("int").alias("_t"), "daytimename")
    lookups = [
        (col, dim.select(F.col("id").alias(f"_{col}"), *attrs), f"_{col}")
        for col, dim, attrs in (
            ("id_dim_customer", customer, [F.col("first_name"), F.col("last_name")]),
            ("id_dim_article", article, [F.col("name").alias("article_name"), F.col("description")]),
            ("id_dim_store", store, [F.col("name").alias("store_name")]),
        )
    ]
    # The long text of the key is not shuffled: it is made of the ids, and added last.
    out = lookup_joins(fact.select(*GRAIN_VALUES), lookups, "inner", salt_from=GRAIN_IDS)
    # Both generated dimensions are bounded (days of the sales span, 1,440
    # minutes) and are broadcast.
    out = out.join(F.broadcast(dates), F.col("id_dim_date") == F.col("_d")).join(
        F.broadcast(times), F.col("id_dim_time") == F.col("_t")
    )
    return out.select(
        grain_key().alias("nk"), "first_name", "last_name", "article_name", "description", "store_name",
        "yearmonth", "weekdayname", "period", "daytimename", "amount", "value",
    )


def sales_by_month_and_store(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Fact count, amount and value per calendar month and store."""
    _, _, fact, _, _, store = _star(spark, root, now)
    totals = fact.groupBy(yearmonth_of_key("id_dim_date").alias("yearmonth"), "id_dim_store").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("amount").cast("long").alias("total_amount"),
        F.sum("value").cast("long").alias("total_value"),
    )
    stores = store.select(F.col("id").alias("id_dim_store"), F.col("nk").alias("store_nk"))
    return totals.join(stores, "id_dim_store").select("yearmonth", "store_nk", "facts", "total_amount", "total_value")


def sales_by_period_and_daypart(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Fact totals by season period, weekend flag and day part."""
    _, staging, fact, _, _, _ = _star(spark, root, now)
    lo, hi = _sale_date_span(staging.sales)
    dates = cal.dim_date(spark, lo, hi).select(F.col("id").cast("int").alias("id_dim_date"), "period", "weekend")
    times = cal.dim_time(spark).select(F.col("id").cast("int").alias("id_dim_time"), "daytimename")
    # Pre-aggregate to one row per (date, time) key, then label.
    per_key = fact.groupBy("id_dim_date", "id_dim_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"), F.sum("value").alias("v")
    )
    labelled = per_key.join(F.broadcast(dates), "id_dim_date").join(F.broadcast(times), "id_dim_time")
    return labelled.groupBy("period", "weekend", "daytimename").agg(
        F.sum("n").cast("long").alias("facts"),
        F.sum("a").cast("long").alias("total_amount"),
        F.sum("v").cast("long").alias("total_value"),
    )


def top_articles_by_value(spark: SparkSession, root: str, k: int = 10, now: datetime = LOAD_CLOCK) -> DataFrame:
    """The ``k`` articles with the highest total value per year.

    Ranking all articles of a year in one window would put a whole year in
    one task.  Candidates are first ranked within (year, article bucket)
    groups; only the top ``k`` of each bucket reach the per-year ranking, so
    its input is at most ``k`` times the bucket count per year.
    """
    _, _, fact, _, article, _ = _star(spark, root, now)
    per_article = fact.groupBy(F.floor(F.col("id_dim_date") / 10000).cast("int").alias("year"), "id_dim_article").agg(
        F.sum("value").cast("long").alias("total_value")
    )
    named = per_article.join(
        article.select(F.col("id").alias("id_dim_article"), F.col("nk").alias("article_nk"), "name"), "id_dim_article"
    )
    buckets = shuffle_partitions(spark)
    order = [F.col("total_value").desc(), F.col("article_nk").asc()]
    local = Window.partitionBy("year", "_bucket").orderBy(*order)
    candidates = (
        named.withColumn("_bucket", F.pmod(F.xxhash64("article_nk"), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int"), "article_nk", "name", "total_value"
    )


def article_companions(spark: SparkSession, root: str, k: int = 10, least: int = 3, now: datetime = LOAD_CLOCK) -> DataFrame:
    """The ``k`` articles most typically bought with each article.

    A basket is what one customer bought in one store on one day.  The walk-in customer stands for many
    people and has no baskets.
    """
    _, _, fact, customer, article, _ = _star(spark, root, now)
    walk_in = customer.where(F.col("nk") == WALK_IN_CUSTOMER).select(F.col("id").alias("id_dim_customer"))  # one row at most
    bought = fact.join(F.broadcast(walk_in), "id_dim_customer", "left_anti")
    numbers = article.select(F.col("id").alias("_id"), F.col("nk").alias("article"))
    named = lookup_joins(bought, [("id_dim_article", numbers, "_id")], salt_from="nk")
    basket = F.struct("id_dim_customer", "id_dim_store", "id_dim_date").alias("basket")
    items = cut_plan(named.select(basket, "article").distinct(), "baskets")
    return companions(items, k, least).select(
        F.col("article").alias("article_nk"), "rank", F.col("companion").alias("companion_nk"), "baskets", "similarity")


def forecast_store_sales(spark: SparkSession, root: str, first_month: str = "2009/07", now: datetime = LOAD_CLOCK) -> DataFrame:
    """Each store's total value in the twelve months from ``first_month`` on, forecast from the facts before it."""
    _, _, fact, _, _, _ = _star(spark, root, now)
    month = F.floor(F.col("id_dim_date") / 10000) * 12 + F.floor(F.col("id_dim_date") / 100) % 100 - 1
    monthly = cut_plan(fact.groupBy(F.col("id_dim_store").alias("store"), month.cast("int").alias("month")).agg(F.sum("value").alias("value")))
    year, of_year = map(int, first_month.split("/"))
    return forecast_months(monthly, year * 12 + of_year - 1).select(
        F.col("store").alias("id_dim_store"),
        F.format_string("%04d/%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1).alias("yearmonth"),
        F.col("actual").alias("actual_value"), "forecast")


def facts_outside_calendar(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Fact rows whose date key is outside the default calendar or whose
    time key has no time-of-day row."""
    _, _, fact, _, _, _ = _star(spark, root, now)
    dates = cal.dim_date(spark).select(F.col("id").cast("int").alias("_d"), F.lit(True).alias("_has_d"))
    times = cal.dim_time(spark).select(F.col("id").cast("int").alias("_t"), F.lit(True).alias("_has_t"))
    j = fact.join(F.broadcast(dates), F.col("id_dim_date") == F.col("_d"), "left").join(
        F.broadcast(times), F.col("id_dim_time") == F.col("_t"), "left"
    )
    no_d, no_t = F.col("_has_d").isNull(), F.col("_has_t").isNull()
    missing = F.when(no_d & no_t, "both").when(no_d, "date").when(no_t, "time")
    return j.where(no_d | no_t).select("nk", "id_dim_date", "id_dim_time", missing.alias("missing"))


def approx_customers_per_store_month(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Estimated distinct customers per month and store.

    An HLL sketch per group (``hll_sketch_agg``, 2^12 buckets, about 1.6%
    standard error) is mergeable, so daily sketches can be rolled up; at low
    cardinality the sketch keeps exact coupons, so small counts are exact.
    """
    _, _, fact, _, _, _ = _star(spark, root, now)
    return fact.groupBy(yearmonth_of_key("id_dim_date").alias("yearmonth"), "id_dim_store").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_dim_customer", 12)).cast("long").alias("customers")
    )


def approx_value_percentiles_by_store(spark: SparkSession, root: str, now: datetime = LOAD_CLOCK) -> DataFrame:
    """Approximate median and 95th percentile of line value per store, with
    the exact fact count (rank error at most 1/1000 of the count)."""
    _, _, fact, _, _, _ = _star(spark, root, now)
    return fact.groupBy("id_dim_store").agg(
        F.count(F.lit(1)).alias("facts"),
        F.percentile_approx("value", [0.5, 0.95], 1000).alias("_p"),
    ).select(
        "id_dim_store", "facts",
        F.col("_p")[0].cast("long").alias("p50"),
        F.col("_p")[1].cast("long").alias("p95"),
    )
