"""The seed scenario of a small retail warehouse, end to end, and its
variations.  Names, numbers and times are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stellate.functions.keys import date_key, time_key
from stellate.operators import staging as stg
from stellate.operators import warehouse as wh
from stellate.specs import OUTLET_FEED, PRODUCT_FEED, SALE_FEED, SHOPPER_FEED

UTC = timezone.utc
T0 = datetime(2005, 3, 4, 9, 5, tzinfo=UTC)
NOW = datetime(2010, 1, 1, tzinfo=UTC)

CUSTOMERS = [
    (1234334, "Kalle", "Schablonski"),
    (2121333, "Bert", "Bradulska"),
    (2434455, "Horst", "Budsano"),
    (3435555, "Dicky", "Droemel"),
    (8856565, "Peter", "Penunsula"),
]
ARTICLES = [(98383, "Screw", "Small nice screw"), (121234, "Nail", "Bent nail"), (92833, "Saw", "Rusty saw")]
STORES = [(311, "Great store"), (511, "Not so great store")]
# (sale number, customer, store, article, price, amount, minutes after 09:05)
SALES = [
    (12334, 1234334, 311, 121234, 79, 50, 0),
    (12334, 1234334, 311, 121234, 69, 100, 1),
    (1454546, 2121333, 511, 92833, 49, 9999, 2),
    (129349344, 8856565, 311, 98383, 10000, 1, 3),
    (1343556456, 3435555, 511, 92833, 9999, 1, 4),
]
EXPECTED_FACT = {
    ("1.2.1.20050304.0905", 1, 2, 1, 20050304, 905, 100, 69),
    ("2.3.2.20050304.0907", 2, 3, 2, 20050304, 907, 9999, 49),
    ("5.1.1.20050304.0908", 5, 1, 1, 20050304, 908, 1, 10000),
    ("4.3.2.20050304.0909", 4, 3, 2, 20050304, 909, 1, 9999),
}


def feeds(spark, customers=CUSTOMERS, articles=ARTICLES, stores=STORES, sales=SALES):
    c = spark.createDataFrame(
        [(nk, 0, i + 1, f, l, "seed", T0) for i, (nk, f, l) in enumerate(customers)], SHOPPER_FEED
    )
    a = spark.createDataFrame(
        [(nk, 0, i + 1, n, d, "seed", T0) for i, (nk, n, d) in enumerate(articles)], PRODUCT_FEED
    )
    s = spark.createDataFrame([(nk, 0, i + 1, n, "seed", T0) for i, (nk, n) in enumerate(stores)], OUTLET_FEED)
    rows = []
    for i, (nk, cu, st, ar, price, amount, minutes) in enumerate(sales):
        when = None if minutes is None else T0 + timedelta(minutes=minutes) if isinstance(minutes, int) else minutes
        rows.append((nk, 1, i + 1, cu, st, ar, when, price, amount, "seed", T0))
    return c, a, s, spark.createDataFrame(rows, SALE_FEED)


def load(spark, key_mode="natural", on_duplicate="last", now=NOW, **kw):
    c, a, s, sales = feeds(spark, **kw)
    customers, articles, stores = stg.stage_customers(c), stg.stage_articles(a), stg.stage_stores(s)
    staged = stg.stage_sales(sales, customers, stores, articles)
    dc = wh.load_dim_customer(None, customers, now)
    da = wh.load_dim_article(None, articles, now)
    ds = wh.load_dim_store(None, stores, now)
    fact = wh.load_fact_sale(None, staged, dc, da, ds, now, key_mode=key_mode, on_duplicate=on_duplicate)
    return staged, (dc, da, ds), fact


def fact_set(fact):
    return {tuple(r) for r in fact.select(
        "nk", "id_dim_customer", "id_dim_article", "id_dim_store", "id_dim_date", "id_dim_time", "amount", "value"
    ).collect()}


def test_seed_fact(spark):
    staged, dims, fact = load(spark)
    assert fact_set(fact) == EXPECTED_FACT
    sale = staged.where("nk = 12334").first()
    assert (sale.price, sale.amount) == (69, 100)
    assert sale.sale_date.replace(tzinfo=None) == T0.replace(tzinfo=None) or sale.sale_date == T0
    assert sorted(r.id for r in staged.collect()) == [1, 2, 3, 4]
    assert {r.created_by for r in dims[0].collect()} == {"etl"}
    assert sorted(r.id for r in fact.collect()) == [1, 2, 3, 4]


def test_reload_only_moves_the_stamp(spark):
    c, a, s, sales = feeds(spark)
    customers = stg.stage_customers(c)
    first = wh.load_dim_customer(None, customers, NOW)
    later = NOW + timedelta(days=1)
    second = wh.load_dim_customer(first, customers, later)
    a_rows = {r.id: r for r in first.collect()}
    for r in second.collect():
        old = a_rows[r.id]
        assert (r.nk, r.first_name, r.last_name, r.created_by) == (old.nk, old.first_name, old.last_name, old.created_by)
        assert r.created_at.replace(tzinfo=None) != old.created_at.replace(tzinfo=None)
    assert second.count() == first.count()


def test_null_description_overwrites(spark):
    _, a, _, _ = feeds(spark)
    articles = stg.stage_articles(a)
    dim = wh.load_dim_article(None, articles, NOW)
    nulled = [(nk, n, None if nk == 98383 else d) for nk, n, d in ARTICLES]
    _, a2, _, _ = feeds(spark, articles=nulled)
    dim2 = wh.load_dim_article(dim, stg.stage_articles(a2), NOW)
    assert dim2.where("nk = 98383").first().description is None
    assert dim2.where("nk = 121234").first().description == "Bent nail"


def test_missing_staging_row_keeps_dimension_row(spark):
    c, *_ = feeds(spark)
    dim = wh.load_dim_customer(None, stg.stage_customers(c), NOW)
    c2, *_ = feeds(spark, customers=CUSTOMERS[:-1])
    dim2 = wh.load_dim_customer(dim, stg.stage_customers(c2), NOW)
    assert dim2.where("nk = 8856565").count() == 1


def test_unknown_store_yields_no_row(spark):
    extra = SALES + [(777, 1234334, 999, 121234, 5, 5, 10)]
    staged, _, fact = load(spark, sales=extra)
    assert staged.where("nk = 777").count() == 0
    assert fact.count() == 4


def test_swapped_dimension_ids(spark):
    c, a, s, sales = feeds(spark)
    customers, articles, stores = stg.stage_customers(c), stg.stage_articles(a), stg.stage_stores(s)
    staged = stg.stage_sales(sales, customers, stores, articles)
    dc = wh.load_dim_customer(None, customers, NOW)
    swapped = dc.withColumn("id", F.when(F.col("id") == 1, 2).when(F.col("id") == 2, 1).otherwise(F.col("id")))
    da, ds = wh.load_dim_article(None, articles, NOW), wh.load_dim_store(None, stores, NOW)
    natural = wh.load_fact_sale(None, staged, swapped, da, ds, NOW)
    by_id = wh.load_fact_sale(None, staged, swapped, da, ds, NOW, key_mode="id")
    nat = {r.nk: r.id_dim_customer for r in natural.collect()}
    ids = {r.nk: r.id_dim_customer for r in by_id.collect()}
    # Kalle (staging id 1) now has dimension id 2 under the natural key.
    assert nat["2.2.1.20050304.0905"] == 2
    assert ids["1.2.1.20050304.0905"] == 1


def test_shared_grain_key(spark):
    dup = SALES + [(99999, 1234334, 311, 121234, 7, 7, T0 + timedelta(seconds=20))]
    with pytest.raises(ValueError):
        load(spark, sales=dup, on_duplicate="error")
    _, _, fact = load(spark, sales=dup)
    row = fact.where("nk = '1.2.1.20050304.0905'").first()
    assert (row.amount, row.value) == (7, 7)


def test_second_peter_is_reported(spark):
    c, *_ = feeds(spark, customers=CUSTOMERS + [(9999999, "Peter", "Other")])
    dim = wh.load_dim_customer(None, stg.stage_customers(c), NOW)
    checks = wh.dimension_checks(wh.DIM_CUSTOMER, dim)
    assert checks["nk_unique"].count() == 0
    assert [r.key_value for r in checks["unique_first_name"].collect()] == ["Peter"]


def test_null_sale_date_is_not_loaded(spark):
    nulled = SALES + [(4242, 2434455, 311, 98383, 1, 1, None)]
    staged, _, fact = load(spark, sales=nulled)
    assert staged.where("nk = 4242").count() == 1
    assert wh.null_date_sales(staged).select("nk").collect()[0].nk == 4242
    assert fact.count() == 4


def test_time_zone_keys(spark):
    df = spark.createDataFrame([(datetime(2005, 6, 30, 23, 30, tzinfo=UTC),)], "ts timestamp")
    r = df.select(
        date_key("ts").alias("d"), time_key("ts").alias("t"),
        date_key("ts", "Europe/Berlin").alias("bd"), time_key("ts", "Europe/Berlin").alias("bt"),
    ).first()
    assert (r.d, r.t, r.bd, r.bt) == (20050630, 2330, 20050701, 130)


def test_overlong_name_is_rejected(spark):
    # A made-up name of 256 letters, and one padded with blanks only.
    long_name = "x" * 256
    padded = "y" * 250 + " " * 10
    c, *_ = feeds(spark, customers=CUSTOMERS + [(1, long_name, "A"), (2, padded, "B")])
    staged = stg.stage_customers(c)
    assert staged.where("nk_number = 1").count() == 0
    assert staged.where("nk_number = 2").count() == 1
    q = stg.quarantine_master(c, stg.CUSTOMER_RULES).collect()
    assert [(r.natural_key, r.reason, r.column) for r in q] == [(1, "too_long", "first_name")]
