"""Load monitoring: counts per delivery batch, and what became of every sale."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate.operators import staging as stg
from stellate.plans import monitoring_jobs, staging_jobs, warehouse_jobs
from stellate.plans.pipeline import Pipeline


def test_counts_per_batch_equal_the_state_after_that_batch(spark, small):
    counts = {r.batch_no: r for r in monitoring_jobs.star_row_counts_by_batch(spark, small).collect()}
    assert all(r.staged + r.quarantined == r.delivered for r in counts.values())
    rejected = staging_jobs.quarantine_feed_rows(spark, small).count()
    assert sum(r.quarantined for r in counts.values()) == rejected
    pipe = Pipeline(spark, small)
    batch = staging_jobs.middle_batch(pipe.feed("sale_feed"))
    todays = stg.resolve_sale_writes(pipe.feed("sale_feed").where(F.col("batch_no") == batch), *pipe.masters())
    written = todays.where(stg.sale_applied()).select("nk").distinct()
    after = staging_jobs.stage_sales_through_batch(spark, small, batch).join(written, "nk").where("sale_date is not null")
    keys = {
        (r.customer_number, r.article_number, r.store_number, r.sale_date.strftime("%Y%m%d%H%M"))
        for r in after.collect()
    }
    assert counts[batch].loaded == len(keys) > 0


def test_every_sale_and_its_value_are_accounted_for(spark, small):
    rows = monitoring_jobs.reconcile_sales_with_fact(spark, small).collect()
    fact = warehouse_jobs.load_fact_sale(spark, small)
    feed = Pipeline(spark, small).feed("sale_feed")
    assert len({(r.store_number, r.outcome) for r in rows}) == len(rows)
    assert sum(r.sales for r in rows) == feed.select("nk").distinct().count()
    assert sum(r.fact_value for r in rows) == fact.agg(F.sum("value")).first()[0]
    assert sum(r.sales for r in rows if r.outcome == "loaded") == fact.count()
    unresolved = staging_jobs.unresolved_sales(spark, small).count()
    assert sum(r.sales for r in rows if r.outcome == "rejected") == unresolved
