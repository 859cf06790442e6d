"""Customers erased from a loaded warehouse, and the next night on the same feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from stellate.plans.erasure import HELD, PASSING, erase
from stellate.plans.pipeline import LOAD_CLOCK
from stellate.plans.warehouse_jobs import NightlyJob
from stellate.session import run_folder
from stellate.sources.versions import TableStore
from stellate.specs import FACT_COLUMNS

KEYS = {"stage_customer": "nk_number", "stage_sale": "customer_number", "dim_customer": "nk"}


def facts(store):
    return {r.nk: tuple(r) for r in store.read_published("star", "fact_sale").select(*FACT_COLUMNS).collect()}


def held(store, numbers):
    """How many rows of any version still name one of the customers."""
    named = sum(
        store.read(name, version).where(F.col(key).isin(numbers)).count()
        for name, key in KEYS.items() for version in store.versions(name))
    rejected = F.col("natural_key").isin(numbers) & (F.col("feed") == "shopper_feed")
    return named + sum(store.read("quarantine", version).where(rejected).count() for version in store.versions("quarantine"))


def test_erased_customers_stay_away(spark, small):
    store = TableStore(spark, run_folder(spark, "erasure"))
    NightlyJob(spark, small, store, LOAD_CLOCK).run()
    before = facts(store)
    rejected = store.read("quarantine").where("feed = 'shopper_feed'").select(F.col("natural_key").alias("nk_number"))
    request = store.read("stage_customer").where("nk_number % 8 = 0 OR nk_number = 999999999").select("nk_number").unionByName(
        rejected).unionByName(spark.range(-3, 0).toDF("nk_number"))
    numbers = [r.nk_number for r in request.join(store.read("stage_customer"), "nk_number", "left_semi").distinct().collect()]
    assert held(store, numbers) > 0

    assert erase(store, spark.createDataFrame([(n,) for n in [*numbers, -1]], "nk_number long")) == []
    after = facts(store)
    assert held(store, numbers) == 0 and not any(store.versions(name) for name in PASSING)
    assert [len(store.versions(name)) for name in HELD] == [1] * len(HELD)
    assert [sum(r[i] for r in after.values()) for i in (6, 7)] == [sum(r[i] for r in before.values()) for i in (6, 7)]
    kept = {key: row for key, row in after.items() if row[1] != 0}
    assert kept.items() <= before.items() and 0 < len(kept) < len(after)

    erase(store, spark.createDataFrame([(numbers[0],)], "nk_number long"))
    assert facts(store) == after
    NightlyJob(spark, small, store, LOAD_CLOCK + timedelta(days=1)).run()
    assert facts(store) == after and held(store, numbers) == 0


def test_versions_of_others_are_named_not_removed(spark, small):
    """Another object may have written tables that somebody still reads."""
    root = run_folder(spark, "erasure")
    NightlyJob(spark, small, TableStore(spark, root), LOAD_CLOCK).run()
    store = TableStore(spark, root)
    left = erase(store, store.read("stage_customer").limit(1))
    assert sorted(left) == sorted(store.version_path(name, 1) for name in (*HELD, *PASSING))
    assert store.versions("dim_customer") == [1, 2]
