"""Versions of master records, and sales that wait for their masters, on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from stellate.operators import history, skew
from stellate.operators import staging as stg

START = datetime(2005, 1, 1, tzinfo=timezone.utc)
MASTER = "nk_number long, batch_no int, seq long, {} created_by string, extracted_at timestamp"
SALE = ("nk long, batch_no int, seq long, customer_number long, store_number long, article_number long, "
        "sale_date timestamp, price long, amount long, created_by string")


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def articles(spark, *writes):
    """Writes as (number, seq, name, description, day of extraction)."""
    return spark.createDataFrame(
        [(nk, seq, seq, name, text, "x", day(at)) for nk, seq, name, text, at in writes], MASTER.format("name string, description string,"))


def people(spark, *writes):
    return spark.createDataFrame(
        [(nk, seq, seq, first, last, "x", day(at)) for nk, seq, first, last, at in writes], MASTER.format("first_name string, last_name string,"))


def shops(spark, *writes):
    return spark.createDataFrame([(nk, seq, seq, name, "x", day(at)) for nk, seq, name, at in writes], MASTER.format("name string,"))


def test_a_changed_text_starts_a_version(spark):
    feed = articles(
        spark, (1, 1, "tea", None, 0), (1, 2, "tea", None, 1), (1, 3, "tea", "green", 2), (1, 3, "tea", "green", 2),
        (1, 4, "tea", None, 3), (1, 5, None, "rejected", 4), (1, 6, "tea", None, 5), (1, 7, "Tea", None, 6), (2, 8, "x" * 300, None, 7))
    found = history.master_versions(feed, stg.ARTICLE_RULES).orderBy("version").collect()
    assert [(r.version, r.name, r.description) for r in found] == [(1, "tea", None), (2, "tea", "green"), (3, "tea", None), (4, "Tea", None)]
    assert [r.since is None for r in found] == [True, False, False, False]


@pytest.mark.parametrize("broadcast", [32 << 20, -1])
def test_sales_take_the_names_of_their_time(spark, monkeypatch, broadcast):
    """A third of the sales name customer 1; without broadcasts they are spread over tasks."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast)
    customers = people(
        spark, (1, 1, "Ann", "Old", 10), (1, 2, "Ann", "New", 20), (1, 3, "Ann", "Late", 15), *[(n, n, "B", "C", 0) for n in range(4, 60)])
    goods = articles(spark, (7, 1, "tea", None, 0), (7, 2, "tea", "green", 12))
    stores = shops(spark, (9, 1, "Main", 0))
    dates = {1: 5, 2: 10, 3: 14.9, 4: 15, 5: 19, 6: 21, 7: None}
    rows = [(n, 1, None if at is None else day(at)) for n, at in dates.items()] + [(n, n % 50 + 5, day(1)) for n in range(100, 250)]
    rows += [(n, 1, day(11)) for n in range(300, 400)]
    sales = spark.createDataFrame(
        [(n, n, customer, 7, 9, at) for n, customer, at in rows],
        "id long, nk long, customer_number long, article_number long, store_number long, sale_date timestamp")
    versions = [history.master_versions(*pair) for pair in (
        (customers, stg.CUSTOMER_RULES), (goods, stg.ARTICLE_RULES), (stores, stg.STORE_RULES))]
    found = {r.nk: r for r in history.at_sale_date(sales, *versions).collect()}
    assert len(found) == len(rows) - 1  # all but the one without a date
    # The third write was extracted before the second, so the second version never applies.
    assert [(found[n].customer_version, found[n].customer_last_name) for n in range(1, 7)] == [
        (1, "Old"), (1, "Old"), (1, "Old"), (3, "Late"), (3, "Late"), (3, "Late")]
    assert found[1].article_description is None and found[3].article_description == "green"


def test_sales_wait_for_their_masters(spark):
    """Sale 1 is applied out of order: its second write needs no waiting, the first and third do."""
    customers = stg.stage_customers(people(spark, (1, 1, "A", "A", 0), (2, 8, "B", "B", 0)))
    goods = stg.stage_articles(articles(spark, (7, 1, "tea", None, 0), (8, 6, "jam", None, 0)))
    stores = stg.stage_stores(shops(spark, (9, 1, "Main", 0)))
    sales = spark.createDataFrame([
        (1, 2, 10, 2, 9, 7, day(1), 100, 1, "a"), (1, 3, 11, 1, 9, 7, day(2), 200, 2, "b"), (1, 4, 12, 1, 9, 8, day(3), 300, 3, "c"),
        (2, 2, 13, 2, 9, 8, None, 50, 1, "d"), (2, 2, 13, 2, 9, 8, None, 50, 1, "d"), (2, 9, 14, 1, 9, 7, day(4), None, 1, "e"),
        (3, 2, 15, 3, 9, 7, day(5), 60, 1, "f"), (4, 3, 16, 1, 9, 7, day(6), 70, 1, "g"),
    ], SALE)
    resolved = stg.resolve_sale_writes(sales, customers, stores, goods, wait=True)
    found = stg.stage_waiting_sales(resolved).orderBy("id").collect()
    assert [(r.id, r.nk, r.price, r.sale_date and r.sale_date.day, r.staged_batch, r.recovered) for r in found] == [
        (1, 1, 300, 2, 3, False), (2, 4, 70, 7, 3, False), (3, 2, 50, None, 8, True)]
    left = {(r.seq, r.reason) for r in stg.quarantine_sales(resolved).collect()}
    assert left == {(14, "null"), (15, "unknown_customer")}


def test_states_say_when_they_held(spark):
    customers = stg.stage_customers(people(spark, (1, 1, "A", "A", 0)))
    goods = stg.stage_articles(articles(spark, (7, 1, "tea", None, 0)))
    stores = stg.stage_stores(shops(spark, (9, 1, "Main", 0)))
    # The write with the lowest number comes last: it gives the sale its date, and changes nothing else.
    sales = spark.createDataFrame([
        (1, 2, 10, 1, 9, 7, day(1), 100, 1, "a"), (1, 5, 12, 1, 9, 7, day(2), 200, 1, "b"), (1, 6, 9, 1, 9, 7, day(0), 50, 1, "c"),
    ], SALE)
    states = history.sale_states(stg.resolve_sale_writes(sales, customers, stores, goods)).orderBy("from_batch").collect()
    assert [(r.from_batch, r.until_batch, r.value, r.id_dim_date) for r in states] == [
        (2, 5, 100, 20050102), (5, 6, 200, 20050102), (6, None, 200, 20050101)]
