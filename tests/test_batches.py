"""Loading one delivery batch, and what each batch changes, on made-up feeds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import cache

import pytest

from stellate.operators.constraints import require_unique
from stellate.operators.staging import SALE_IDS
from stellate.plans import history_jobs, warehouse_jobs
from stellate.plans.pipeline import LOAD_CLOCK, Pipeline
from stellate.plans.warehouse_jobs import fact_from_feeds
from stellate.session import run_folder
from stellate.sources.feeds import import_tables
from stellate.specs import OUTLET_FEED, PRODUCT_FEED, SALE_FEED, SHOPPER_FEED

NOON = datetime(2005, 3, 4, 12, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feeds(spark):
    """Sales 1 and 2 share a key until 1 moves away in batch 3; 3 moves to a new store, 4 loses its price write,
    5 is corrected back and forth, 6 gets an earlier write late, and 7 takes over the key that 3 left."""
    folder = run_folder(spark, "feeds")
    spark.createDataFrame([(n, 0, n, "A", f"P{n}", "x", NOON) for n in (1, 2)] + [(1, 3, 50, "A", "New", "x", NOON)], SHOPPER_FEED).write.parquet(f"{folder}/shopper_feed.parquet")
    spark.createDataFrame([(7, 0, 3, "tea", None, "x", NOON)], PRODUCT_FEED).write.parquet(f"{folder}/product_feed.parquet")
    spark.createDataFrame([(9, 0, 4, "Main", "x", NOON), (8, 3, 51, "New", "x", NOON)], OUTLET_FEED).write.parquet(f"{folder}/outlet_feed.parquet")

    def sale(nk, batch, seq, customer, store, minute, price):
        return nk, batch, seq, customer, store, 7, NOON + timedelta(minutes=minute), price, 1, "x", NOON

    rows = [
        sale(1, 1, 10, 1, 9, 0, 100), sale(2, 1, 9, 1, 9, 0, 200), sale(3, 1, 12, 1, 9, 5, 300), sale(4, 1, 13, 2, 9, 0, 400),
        sale(5, 1, 14, 2, 9, 1, 500), sale(5, 2, 20, 2, 9, 1, 501), sale(5, 3, 30, 2, 9, 1, 500), sale(6, 2, 21, 2, 9, 2, 600),
        sale(1, 3, 31, 2, 9, 3, 100), sale(3, 3, 32, 1, 8, 5, 300), sale(4, 3, 33, 2, 9, 0, None), sale(6, 3, 19, 2, 9, 7, 1),
        sale(7, 3, 34, 1, 9, 5, 700), sale(7, 3, 34, 1, 9, 5, 700), sale(8, 4, 40, 1, 9, 5, 800), sale(3, 4, 41, 1, 9, 6, 310)]
    spark.createDataFrame(rows, SALE_FEED).write.parquet(f"{folder}/sale_feed.parquet")
    return folder


@cache
def facts(spark, folder, batch):
    """A full load of what was delivered up to a batch."""
    pipe = Pipeline(spark, folder, max_batch=batch)
    staging = pipe.stage()
    fact = pipe.load_fact(staging, pipe.load_dimensions(staging, LOAD_CLOCK), LOAD_CLOCK)
    return {r.nk: (r.amount, r.value) for r in fact.collect()}


def test_changes_lead_from_each_load_to_the_next(spark, feeds):
    changes = history_jobs.fact_change_feed(spark, feeds).collect()
    table = {}
    for batch in range(1, 5):
        for r in [r for r in changes if r.batch_no == batch]:
            old, new = (r.old_amount, r.old_value), (r.new_amount, r.new_value)
            assert table.get(r.nk, (None, None)) == old and old != new
            assert r.change == ("inserted" if old == (None, None) else "deleted" if new == (None, None) else "updated")
            table.pop(r.nk, None)
            if r.change != "deleted":
                table[r.nk] = new
        assert table == facts(spark, feeds, batch)


def test_a_batch_loads_like_all_batches(spark, feeds):
    for batch in (3, 4):
        before = facts(spark, feeds, batch - 1)
        found = {r.nk: (r.amount, r.value) for r in warehouse_jobs.incremental_star_load(spark, feeds, batch).collect()}
        assert found == before | facts(spark, feeds, batch)
        full = Pipeline(spark, feeds, max_batch=batch).stage()
        earlier = Pipeline(spark, feeds, max_batch=batch - 1)
        alone = Pipeline(spark, feeds, store=earlier.store, max_batch=batch).stage_batch(earlier.stage())
        for table in ("customers", "articles", "stores", "sales"):
            one, other = getattr(full, table), getattr(alone, table)
            assert sorted(map(str, one.select(*other.columns).collect())) == sorted(map(str, other.collect()))


def test_moved_sales_leave_keys_behind(spark, feeds):
    """Sale 1's old key is still held by sale 2, and sale 3's by sale 7."""
    found = {tuple(r) for r in warehouse_jobs.stale_fact_rows(spark, feeds, 4).collect()}
    assert found == {("1.1.2.20050304.1205", 3, "1.1.1.20050304.1205")}
    assert {r.sale_nk for r in warehouse_jobs.stale_fact_rows(spark, feeds, 3).collect()} == {6}


def test_a_refused_table_has_no_view(spark, feeds):
    assert [r.schema_ok for r in import_tables(spark, feeds, ["outlet_feed"], "t_").collect()] == [True]
    assert spark.table("t_outlet_feed").count() == 2
    other = run_folder(spark, "feeds")
    spark.range(3).write.parquet(f"{other}/outlet_feed.parquet")
    assert [r.schema_ok for r in import_tables(spark, other, ["outlet_feed"], "t_").collect()] == [False]
    assert not spark.catalog.tableExists("t_outlet_feed")


def test_fact_load_carries_only_what_it_reads(spark, feeds):
    """The sale grain is written only for later readers, and no time of receipt or staging id is carried along."""
    pipe = Pipeline(spark, feeds)
    staging = pipe.stage(master_ids=False)
    dims = pipe.load_dimensions(staging, LOAD_CLOCK)
    fact = pipe.load_fact(staging, dims, LOAD_CLOCK)
    assert "sale_grain" not in pipe.written and "id_customer" not in staging.sales.columns
    assert "received_at" not in pipe.resolved_sales(staging.customers, staging.stores, staging.articles).columns
    assert {r.nk: (r.amount, r.value) for r in fact.collect()} == facts(spark, feeds, None)
    kept = pipe.load_fact(staging, dims, LOAD_CLOCK, keep_grain=True)
    assert "sale_grain" in pipe.written and kept.count() == fact.count()


def test_staged_sales_hold_what_their_load_reads(spark, feeds):
    """A load by staging ids carries no business numbers along, and the other way round."""
    pipe, staging, fact = fact_from_feeds(spark, feeds, key_mode="id")
    assert staging.sales.columns == ["id", "nk", "sale_date", "price", "amount", *SALE_IDS, "first_batch"]
    assert {r.nk: (r.amount, r.value) for r in fact.collect()} == facts(spark, feeds, None)
    assert {"customer_number", "created_by", *SALE_IDS} <= set(pipe.stage().sales.columns)
    assert not {"created_by", *SALE_IDS} & set(pipe.stage(master_ids=False).sales.columns)


def test_required_keys_are_unique(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "nk string")
    require_unique(rows, ["nk"], "t")
    with pytest.raises(ValueError, match="t nk unique violated.*'key_value': 'b'"):
        require_unique(rows.union(rows.where("nk = 'b'")), ["nk"], "t")
