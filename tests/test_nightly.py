"""The nightly job on one warehouse, night after night and after a stop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from stellate.plans import warehouse_jobs
from stellate.plans.pipeline import Pipeline
from stellate.plans.warehouse_jobs import NightlyJob
from stellate.session import run_folder
from stellate.sources.versions import TableStore

NIGHT = datetime(2020, 1, 1, 23, 59, tzinfo=timezone.utc)


def feeds(spark, source: str, folder: str, factor: int) -> str:
    """The feeds of ``source`` with all prices multiplied."""
    for name in ("shopper_feed", "product_feed", "outlet_feed", "sale_feed"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "sale_feed":
            table = table.withColumn("price", F.col("price") * factor)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_second_night_updates_the_first(spark, small):
    folder = run_folder(spark, "nights")
    store = TableStore(spark, f"{folder}/store")
    first = feeds(spark, small, f"{folder}/first", 1)
    second = feeds(spark, small, f"{folder}/second", 2)
    one = {r.nk: r for r in NightlyJob(spark, first, store, NIGHT).run().collect()}
    later = NIGHT + timedelta(days=1)
    assert NightlyJob(spark, second, store, later).run(stop_after="dim_store") is None
    assert {r.nk: r for r in store.read_published("star", "fact_sale").collect()} == one
    two = {r.nk: r for r in NightlyJob(spark, second, store, later).run().collect()}
    assert len(one) == len(two)
    for key, row in two.items():
        assert row.id == one[key].id and row.value == 2 * one[key].value
        assert row.created_at - one[key].created_at == timedelta(days=1)


def test_nights_add_up_to_separate_loads(spark, small):
    """A fact key has the values and the clock of the last night that produced it."""
    nights = [(1500, NIGHT), (None, NIGHT + timedelta(days=1))]
    expected = {}
    for batch, now in nights:
        pipe = Pipeline(spark, small, max_batch=batch)
        staging = pipe.stage()
        fact = pipe.load_fact(staging, pipe.load_dimensions(staging, now), now)
        expected |= {r.nk: r for r in fact.select(*warehouse_jobs.FACT_OUT).collect()}
    found = warehouse_jobs.nightly_load_successive_nights(spark, small, [*nights, nights[-1]])  # the last one twice
    assert {r.nk: r for r in found.collect()} == expected


def test_a_restart_repeats_no_finished_step(spark, small, monkeypatch):
    """Every step is computed once, wherever the first attempt stopped."""
    computed = []
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda store, df, name, version=None: computed.append(name) or write(store, df, name, version))
    whole = None
    for stop in (None, *NightlyJob.STEPS[:-1]):
        store = TableStore(spark, run_folder(spark, "nights"))
        computed.clear()
        if stop:
            assert NightlyJob(spark, small, store, NIGHT).run(stop_after=stop) is None
            assert store.published("star") is None
        rows = {r.nk: r for r in NightlyJob(spark, small, store, NIGHT).run().collect()}
        assert len(computed) == len(set(computed)) and set(NightlyJob.STEPS[:-1]) <= set(computed)
        whole = whole or rows
        assert rows == whole
