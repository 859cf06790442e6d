"""Forecasts of monthly totals: each store's own level times a season that all stores share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = 36  # months


def forecast_months(monthly: DataFrame, first: int, months: int = 12) -> DataFrame:
    """Forecast ``months`` months from month ``first`` on for every store that sold something before.

    ``monthly`` has one row of ``store``, ``month`` (an integer that counts months) and ``value``.  A store's level is its mean month
    since its first sale, within the last ``HISTORY`` months; single stores sell too little to have a season of their own, so
    the season comes from the totals of all.  Months from ``first`` on only appear as ``actual``.
    """
    past = monthly.where(F.col("month") < first)
    recent = past.where(F.col("month") >= first - HISTORY)
    levels = past.groupBy("store").agg(F.min("month").alias("_since")).join(
        recent.groupBy("store").agg(F.sum("value").alias("_sold")), "store", "left").select(
        "store", (F.coalesce("_sold", F.lit(0)) / (first - F.greatest("_since", F.lit(first - HISTORY)))).alias("_level"))

    # A row for each month since the first sale, and one for each month of the year.
    totals = recent.groupBy("month").agg(F.sum("value").alias("_total"))
    begun = recent.agg(F.min("month")).first()[0]
    grid = monthly.sparkSession.range(first if begun is None else begun, first).select(F.col("id").cast("int").alias("month"))
    season = grid.join(totals, "month", "left").groupBy((F.col("month") % 12).alias("_of_year")).agg(
        F.avg(F.coalesce("_total", F.lit(0))).alias("_mean"))
    mean = (recent.agg(F.sum("value")).first()[0] or 0) / max(1, first - (first if begun is None else begun))
    factor = F.coalesce(F.col("_mean") / mean, F.lit(1.0)) if mean > 0 else F.lit(1.0)

    ahead = levels.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))))
    return (
        ahead.join(monthly.select("store", "month", "value"), ["store", "month"], "left")
        .join(F.broadcast(season), F.col("month") % 12 == F.col("_of_year"), "left")  # twelve rows
        .select("store", "month", F.coalesce("value", F.lit(0)).cast("long").alias("actual"), (F.col("_level") * factor).alias("forecast")))
