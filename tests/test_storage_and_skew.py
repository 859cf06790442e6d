"""Versioned publishing, salted joins and plan shapes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stellate.operators import skew
from stellate.sources.feeds import series, slice_predicates, values_source
from stellate.sources.versions import TableStore
from stellate.specs import SHOPPER_FEED


def test_versions_refuse_overwrite_and_skip_incomplete(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.range(5)
    v1 = store.write(df, "t")
    with pytest.raises(FileExistsError):
        store.write(df, "t", v1)
    # A cut-off write leaves a folder without its completion marker.
    spark.range(3).write.parquet(store.version_path("t", 2))
    store._fs.delete(store._Path(store.version_path("t", 2) + "/_SUCCESS"), False)
    assert store.complete_versions("t") == [1]
    assert store.read("t").count() == 5
    with pytest.raises(FileNotFoundError):
        store.read("t", 2)
    with pytest.raises(RuntimeError):
        store.publish("m", {"t": 2})
    store.publish("m", {"t": v1})
    assert store.read_published("m", "t").count() == 5
    assert store.next_version("t") == 3


def test_salted_lookup_equals_plain_join(spark, monkeypatch):
    # One hot key holds most rows of the large side.
    big = spark.range(0, 5000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 5 == 0, F.col("id") % 40).otherwise(F.lit(7)).alias("k")
    )
    small = spark.range(0, 40).select(F.col("id").alias("key"), (F.col("id") * 10).alias("v"))
    hot = skew.hot_keys(big, ["k"], partitions=8)
    assert [h[0] for h in hot["k"]] == ["7"] and hot["k"][0][1] >= 2
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    joined = skew.lookup_join(big, small, "k", "key", "left", hot["k"], salt_from="seq")
    plain = big.join(small, big.k == small.key, "left").drop("key")
    assert sorted(joined.collect()) == sorted(plain.select(*joined.columns).collect())
    assert "BroadcastNestedLoopJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_values_source_casts_strictly(spark):
    ok = values_source(spark, [(1, " Ånna ", "Ek", "seed")], type(SHOPPER_FEED)([SHOPPER_FEED[c] for c in ("nk_number", "first_name", "last_name", "created_by")]))
    assert ok.first().first_name == " Ånna "
    with pytest.raises(ValueError):
        values_source(spark, [("not a number", "a", "b", "c")], type(SHOPPER_FEED)([SHOPPER_FEED[c] for c in ("nk_number", "first_name", "last_name", "created_by")]))


def test_series_and_slices(spark):
    assert series(spark, 0, 1439).count() == 1440
    assert series(spark, 5, 4).count() == 0
    preds = slice_predicates("seq", 1, 100, 4)
    rows = spark.createDataFrame([(None,), (0,), (1,), (50,), (100,), (1000,)], "seq bigint")
    hits = sum(rows.where(p).count() for p in preds)
    assert hits == rows.count()


def test_load_plans_use_no_python_udf_or_cartesian(spark, small):
    from stellate.plans.pipeline import LOAD_CLOCK, Pipeline

    pipe = Pipeline(spark, small)
    staging = pipe.stage()
    dims = pipe.load_dimensions(staging, LOAD_CLOCK)
    from stellate.operators import warehouse as wh

    plan = wh.load_fact_from_grain(None, wh.sale_grain(staging.sales, *dims), LOAD_CLOCK)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
