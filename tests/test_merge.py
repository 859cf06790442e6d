"""Keyed writes: upsert rules, id assignment, net effect of write batches,
defaults and lookups, checked against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.operators import merge
from stellate.operators.constraints import check_length, check_not_null, check_unique
from stellate.session import run_folder
from stellate.sources.versions import TableStore

SCHEMA = "id bigint, k bigint, a string, b string"


@pytest.fixture(params=["-1", "10MB"])
def broadcast_limit(spark, request):
    """Spark's own limit, so that joins shuffle both sides or broadcast the small one."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_upsert_rules(spark, broadcast_limit):
    target = spark.createDataFrame([(1, 10, "x", "keep"), (2, 20, "y", "keep"), (5, 30, "z", "keep")], SCHEMA)
    source = spark.createDataFrame([(20, None, "new"), (40, "w", "new"), (35, "v", "new")], "k bigint, a string, b string")
    out = {r.k: r for r in merge.upsert(target, source, "k", ["a"]).collect()}
    assert out[10].a == "x" and out[10].id == 1
    assert out[20].a is None and out[20].b == "keep" and out[20].id == 2
    assert (out[35].id, out[40].id) == (6, 7)
    assert out[40].b == "new"


def test_large_upsert_joins_the_target_once(spark, broadcast_limit, monkeypatch):
    target = spark.createDataFrame([(i, i * 10 if i % 7 else None, f"a{i}", "keep") for i in range(1, 60)], SCHEMA)
    source = spark.createDataFrame([(k, None if k % 3 else f"s{k}", k % 11) for k in range(5, 800, 5)] + [(None, "none", 1)], "k bigint, a string, turn bigint")

    def upserted():
        return merge.upsert(target, source, "k", ["a", "b"], order_by=["turn"], insert_defaults={"b": F.lit("new")})

    small = sorted(map(tuple, upserted().collect()))
    monkeypatch.setattr(merge.skew, "BROADCAST_BYTES", 0)
    large = upserted()
    assert sorted(map(tuple, large.collect())) == small and len(small) == 160 - 51 + 59
    assert "SortMergeJoin" not in large._jdf.queryExecution().executedPlan().toString()  # only written rows are left to read


def test_upsert_rejects_repeated_source_key(spark):
    target = spark.createDataFrame([(1, 10, "x", "q")], SCHEMA)
    source = spark.createDataFrame([(10, "a", "b"), (10, "c", "d")], "k bigint, a string, b string")
    with pytest.raises(ValueError):
        merge.upsert(target, source, "k", ["a"]).collect()


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assign_ids_is_a_global_rank(spark, parts):
    keys = list(range(1, 2001))
    random.Random(parts).shuffle(keys)
    df = spark.createDataFrame([(None, k, k * 7 % 13) for k in keys], "id bigint, k bigint, g bigint").repartition(parts)
    out = merge.assign_ids(df, ["g", "k"], start=100, partitions=parts)
    got = {r.k: r.id for r in out.collect()}
    expected = {k: 101 + i for i, k in enumerate(sorted(keys, key=lambda k: (k * 7 % 13, k)))}
    assert got == expected


def test_net_effect_equals_sequential_upserts(spark):
    rnd = random.Random(7)
    writes = []
    for seq in range(1, 400):
        writes.append((rnd.randint(1, 40), seq, rnd.choice([None, "a", "b", "c"]), rnd.choice([None, "p", "q"])))
    writes += writes[:30]  # repeated deliveries
    df = spark.createDataFrame(writes, "k bigint, seq bigint, last string, first string")
    net = {r.k: (r.last, r.first) for r in merge.net_effect(df, "k", "seq", ["last"], ["first"]).collect()}
    state = {}
    for k, seq, last, first in sorted(set(writes), key=lambda w: w[1]):
        state[k] = (last, state[k][1]) if k in state else (last, first)
    assert net == state


def test_apply_defaults_keeps_explicit_nulls(spark):
    now = datetime(2010, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, None), (2, "x")], "id bigint, config string")
    cols = [("id", T.LongType(), None), ("config", T.StringType(), None), ("active", T.BooleanType(), True),
            ("created_by", T.StringType(), "admin"), ("created_at", T.TimestampType(), "now")]
    rows = merge.apply_defaults(df, cols, now).orderBy("id").collect()
    assert rows[0].config is None and rows[0].active is True and rows[0].created_by == "admin"
    assert rows[1].created_at.replace(tzinfo=None) == datetime(2010, 1, 1)


def test_update_from_lookup(spark):
    df = spark.createDataFrame([(1, -1), (2, None)], "id bigint, tpl bigint")
    one = spark.createDataFrame([(7, "a")], "id bigint, nk string")
    assert {r.tpl for r in merge.update_from_lookup(df, "tpl", one, "id").collect()} == {7}
    none = one.where("false")
    assert {r.tpl for r in merge.update_from_lookup(df, "tpl", none, "id").collect()} == {None}
    two = spark.createDataFrame([(7, "a"), (8, "a")], "id bigint, nk string")
    with pytest.raises(Exception):
        merge.update_from_lookup(df, "tpl", two, "id").collect()


def test_constraint_checks(spark):
    # Made-up rows with repeated keys, NULLs and over-long text.
    df = spark.createDataFrame(
        [(1, "a", "x" * 256), (1, "a", "ok"), (2, None, "y" * 255 + "   "), (3, "b", None)],
        "seq bigint, name string, text string",
    )
    uniq = check_unique(df, ["seq", "name"], "t").collect()
    assert [(r.key_value, r.occurrences) for r in uniq] == [("1|a", 2)]
    nn = check_not_null(df, ["name", "text"], "seq", "t").collect()
    assert sorted((r.seq, r.column_name) for r in nn) == [(2, "name"), (3, "text")]
    ln = check_length(df, {"text": 255}, "seq", "t").collect()
    assert [(r.row_id, r.length) for r in ln] == [(1, 256)]
    assert check_unique(df.withColumn("name", F.lit(None).cast("string")), ["name"]).count() == 0


def test_numbered_tables_are_written_once(spark):
    """A table in the order of its ids is stored without them and has them when it is read."""
    store = TableStore(spark, run_folder(spark, "numbered"))
    rows = spark.range(1000).selectExpr("(id * 37) % 1000 AS k", "id AS v").repartition(5)
    version = store.write(merge.place_rows(rows, ["k"], 4), "t")
    assert "id" not in spark.read.parquet(store.version_path("t", version)).columns
    table = store.read("t", version)
    assert table.columns == ["id", "k", "v"]
    assert sorted((r.id, r.k) for r in table.collect()) == [(i + 1, i) for i in range(1000)]
