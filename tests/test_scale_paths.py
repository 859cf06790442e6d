"""The paths taken on large tables, forced on small ones: key tables too
large to broadcast (salted shuffle joins), and the accuracy promises of the
approximate reports."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from stellate.operators import skew
from stellate.operators import staging as stg
from stellate.operators import warehouse as wh
from stellate.plans import report_jobs, staging_jobs
from stellate.plans.pipeline import LOAD_CLOCK, Pipeline
from stellate.session import cut_plan


def test_shuffled_salted_lookups_give_the_same_staging_and_fact(spark, small, monkeypatch):
    pipe = Pipeline(spark, small)
    customers, stores, articles = pipe.masters()
    feed = pipe.feed("sale_feed")
    broadcast = stg.stage_sales(feed, customers, stores, articles)
    dims = (
        wh.load_dim_customer(None, customers, LOAD_CLOCK),
        wh.load_dim_article(None, articles, LOAD_CLOCK),
        wh.load_dim_store(None, stores, LOAD_CLOCK),
    )
    fact_b = {tuple(r) for r in wh.load_fact_sale(None, broadcast, *dims, LOAD_CLOCK).drop("id").collect()}
    rows_b = sorted(tuple(r) for r in broadcast.collect())
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    shuffled = stg.stage_sales(feed, customers, stores, articles)
    plan = stg.resolve_sale_writes(feed, customers, stores, articles)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert sorted(tuple(r) for r in shuffled.collect()) == rows_b
    fact_s = {tuple(r) for r in wh.load_fact_sale(None, shuffled, *dims, LOAD_CLOCK).drop("id").collect()}
    assert fact_s == fact_b


def test_approximate_reports_meet_their_bounds(spark, medium):
    fact = report_jobs._star(spark, medium, LOAD_CLOCK)[2]
    exact = defaultdict(set)
    values = defaultdict(list)
    for r in fact.select("id_dim_date", "id_dim_store", "id_dim_customer", "value").collect():
        ym = f"{r.id_dim_date // 10000:04d}/{r.id_dim_date // 100 % 100:02d}"
        exact[(ym, r.id_dim_store)].add(r.id_dim_customer)
        values[r.id_dim_store].append(r.value)
    approx = {(r.yearmonth, r.id_dim_store): r.customers for r in report_jobs.approx_customers_per_store_month(spark, medium).collect()}
    assert set(approx) == set(exact)
    within = 0
    for key, members in exact.items():
        n = len(members)
        if n < 100:
            assert approx[key] == n, key
        within += abs(approx[key] - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)
    for r in report_jobs.approx_value_percentiles_by_store(spark, medium).collect():
        vs = sorted(values[r.id_dim_store])
        assert r.facts == len(vs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            target = q * len(vs)
            assert lo - 0.01 * len(vs) <= target <= hi + 0.01 * len(vs)


def test_facts_are_keyed_after_they_are_moved(spark):
    """The long text of the key is not in the rows that are grouped and numbered."""
    sales = [(1, 901, 7, 5, 3, 20050304, 905, 2, 10), (2, 902, 7, 5, 3, 20050304, 905, 4, 30), (3, 903, 8, 5, 3, 20050304, 0, 1, 20)]
    grain = spark.createDataFrame(
        sales, "_sale_id long, _sale_nk long, id_dim_customer long, id_dim_article long, id_dim_store long, id_dim_date int, id_dim_time int, amount long, value long")
    fact = wh.load_fact_from_grain(None, grain, LOAD_CLOCK)
    assert {(r.id, r.nk, r.amount, r.value) for r in fact.collect()} == {(1, "7.5.3.20050304.0905", 4, 30), (2, "8.5.3.20050304.0000", 1, 20)}
    assert [tuple(r) for r in wh.fact_key_collisions(grain).collect()] == [("7.5.3.20050304.0905", 2, 901, 902, 902)]


def test_sales_of_one_fact_are_together_after_the_joins(spark, monkeypatch):
    """Large dimensions: sales are shuffled for the joins, and not once more to find the last sale of each key."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Most sales are of customer 0, and many share customer, article, store and minute.
        sales = spark.range(1, 2001).selectExpr(
            "id", "id + 5000 AS nk", "IF(id % 3 = 0, id % 50, 0) AS customer_number", "id % 7 AS article_number", "id % 2 AS store_number",
            "timestamp_seconds(1100000000 + 60 * (id % 11)) AS sale_date", "id AS price", "1L AS amount")
        dims = [spark.range(n).selectExpr("id AS nk", "id + 100 AS id") for n in (50, 7, 2)]
        joined = wh.sale_grain(sales, *dims, keep_place=True)
        rows = wh.fact_rows(joined, LOAD_CLOCK)
        plain = wh.fact_rows(wh.sale_grain(sales, *dims), LOAD_CLOCK)
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, plain.collect()))

        def exchanges(df):
            return df._jdf.queryExecution().sparkPlan().toString().count("Exchange"), df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")

        assert exchanges(rows) == exchanges(joined)
        assert exchanges(plain)[1] == exchanges(rows)[1] + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_keys_are_counted_without_shuffling_all_keys(spark):
    # 60,000 keys with one row each, two with many, and rows without a key.
    rows = spark.range(100_000).selectExpr("CASE WHEN id < 60000 THEN id WHEN id < 80000 THEN -1 WHEN id < 99000 THEN -2 END AS a", "id AS b")
    rows = rows.repartition(4)
    assert {k: sorted(v) for k, v in skew.hot_keys(rows, ["a", "b"], partitions=8).items()} == {"a": [("-1", 2), ("-2", 2)], "b": []}


def test_staging_moves_whole_writes_and_drops_rejected_ones_first(spark, monkeypatch):
    """Writes of unknown stores are gone before the others are shuffled for a large table of customers."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    masters = [spark.range(n).selectExpr("id AS nk_number", "id + 1 AS id", "1 AS first_batch") for n in (50, 2, 3)]
    writes = spark.range(600).selectExpr(
        "id % 500 AS nk", "2 AS batch_no", "id AS seq", "id % 50 AS customer_number", "id % 4 AS store_number", "id % 3 AS article_number",
        "timestamp_seconds(id) AS sale_date", "id AS price", "1L AS amount", "'till' AS created_by")
    resolved = stg.resolve_sale_writes(writes, *masters)
    plan = resolved._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "customer_number" in joins[0]  # the outermost join comes last
    staged = {r.nk: r.price for r in stg.stage_sales_from_resolved(resolved).collect()}
    assert staged == {i % 500: i for i in range(600) if i % 4 < 2}


def test_rows_of_hot_keys_are_joined_where_they_are(spark, monkeypatch):
    """Only rows of cold keys are shuffled for a large key table, and rows without a key are kept."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    sales = spark.range(0, 4000, 1, 4).selectExpr(
        "id", "CASE WHEN id % 10 < 7 THEN 7 WHEN id % 10 < 9 THEN id % 200 END AS k").withColumn("read_in", F.spark_partition_id())
    sales = cut_plan(sales)
    numbers = spark.range(150).selectExpr("id AS number", "id * 10 AS v")
    joined = skew.lookup_joins(sales, [("k", numbers, "number")], "left", salt_from="id")
    assert sorted((r.id, r.v) for r in joined.collect()) == [
        (i, k * 10 if k is not None and k < 150 else None) for i in range(4000) for k in [7 if i % 10 < 7 else i % 200 if i % 10 < 9 else None]]
    file = F.struct("read_in", F.spark_partition_id().alias("now_in"))
    moves = {tuple(r.file) for r in joined.where("k = 7").select(file.alias("file")).distinct().collect()}
    assert len({old for old, _ in moves}) == len(moves) == 4
    found = skew.lookup_joins(sales, [("k", numbers, "number")], salt_from="id")
    assert found.count() == joined.where("v IS NOT NULL").count()


def test_sale_numbers_are_counted_after_the_shuffle(spark, small):
    """No task counts the writes of sale numbers that it holds only in part."""
    plan = staging_jobs.unresolved_sales(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.rindex("partial_") < plan.index("hashpartitioning(nk")
