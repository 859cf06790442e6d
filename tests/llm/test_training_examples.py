"""Hard negatives, texts with a middle to fill in and source mixes against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.llm import hard_negatives
from stellate.llm.fill_in_middle import fill_in_middle, rearrange, restored
from stellate.llm.hard_negatives import mine_hard_negatives
from stellate.llm.source_mix import mix_sources

VECTORS = "vec_id long, embedding array<float>, label int, score int"  # the last clashes with a result column


def plain_negatives(rows, anchors):
    """Every anchor compared with every row."""
    rows = [(i, tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)), label) for i, v, label in rows]

    def score(a, b):
        return sum(int(x) * int(y) for x, y in zip(a, b))

    found = []
    for i, v, label in rows:
        if i not in anchors:
            continue
        others = sorted((-score(v, w), j, m) for j, w, m in rows if j != i)
        for s, j, _ in [r for r in others if r[2] == label][:5]:
            fit = [r for r in others if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            found += [(i, j, k, n, -s, -t) for k, (t, n, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [4096, 40])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.2, 5)).tolist(), int(rng.integers(3))) for i in range(1200)]
    rows += [(i, rows[7][1], i % 3) for i in range(1200, 1240)]  # one vector many times
    rows += [(1250, [0.0] * 5, 1), (1251, [0.5, 0.25], 2), (1300, [], 0), (1301, [9000.0, 1.0, 1.0, 1.0, 1.0], 1)]
    odd = [(1400, None, 1), (1401, [1.0, None, 0.0, 0.0, 0.0], 1), (1402, [float("nan")] * 5, 2), (1450, [float("inf")] * 5, 2), (1500, [1.0] * 5, None)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], VECTORS)
    found = mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, set(range(0, 1600, 50)))


def test_repeated_vectors_are_rows_of_their_own(spark):
    rows = [(1, [1.0, 0.0], 0, 1), (1, [1.0, 0.0], 0, 1), (2, [1.0, 0.0], 0, 1), (3, [0.75, 0.0], 1, 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).collect()
    assert list(map(tuple, found)) == [(1, 2, 1, 3, 65536, 49152)] * 2
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 1).count() == 0


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 60, (2000, 4)) * rng.choice([0, 1, 9], (2000, 1))).astype(np.int64)
    directions = hard_negatives.spread_directions(vectors[:100].astype(float), 6)
    angles = hard_negatives.angles_to(directions, vectors.astype(float))
    shard = hard_negatives.Shard(np.arange(2000), np.zeros(2000), vectors, angles)
    own = vectors[:50].astype(float)
    lower, upper = shard.bounds(hard_negatives.Anchors(None, np.arange(50), None, own, angles[:50], None, None))
    for w, at in enumerate(shard.starts):
        scores = own @ shard.vectors[at:at + hard_negatives.WINDOW].T
        assert (scores.min(axis=1) >= lower[:, w]).all() and (scores.max(axis=1) <= upper[:, w]).all()
    assert (upper - lower < 2 * np.linalg.norm(own, axis=1)[:, None] * shard.longest).any()


def test_cuts_fall_between_units():
    assert rearrange("ab, c", 1, 3, "psm") == (4, "psm", 2, 2, "<P>ab<S>c<M>, ")
    assert rearrange("ab, c", 8, 4, "spm") == (4, "spm", 4, 1, "<S><P>ab, <M>c")
    assert rearrange("a<S>", 0, 1, "psm") == (4, "plain", None, None, "a<S>")
    assert rearrange("", 0, 1, "psm") == (0, "plain", None, None, "")


def test_rearranged_texts_can_be_restored(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab \n<S>PMé日") for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "<S", "word " * 100_000]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs)
    found = found.select("document.doc_id", "document.text", "units", "form", restored(F.col("output"), F.col("form")).alias("again")).collect()
    assert len(found) == len(rows) and all(r["again"] == (r["text"] or "") for r in found)
    for r in found:
        text = r["text"] or ""
        h = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        plain = int(h[16:24], 16) % 100 >= 90 or not text or re.search("<[PSM]>", text)
        assert r["form"] == ("plain" if plain else "spm" if int(h[24:32], 16) % 100 < 20 else "psm")
        assert r["units"] == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    sources = {"big": (6, 8000), "mid": (1, 3000), "a": (4, 300), None: (2, 500), "unlisted": (None, 200), "empty": (5, 0)}
    rows = []
    for source, (_, n) in sources.items():
        while n > 0:
            size = min(n, rng.choice([0, 1, 7, 90, 700]))
            rows.append((len(rows), " \t".join(["wörd"] * size), source, -1))
            n -= size
    rows += [(len(rows), None, "empty", -1), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = spark.createDataFrame([(s, w) for s, (w, _) in sources.items() if w], "source string, weight int")
    mix = mix_sources(docs, weights, block=8, shard_blocks=100)
    found = mix.collect()
    assert len(found) == len(rows)

    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in sources}
    total, target, free = 1.5 * sum(sizes.values()), dict.fromkeys(sources, 0.0), {s for s, (w, _) in sources.items() if w}
    while free:
        rest, weight = total - sum(target.values()), sum(sources[s][0] for s in free)
        full = {s for s in free if rest * sources[s][0] / weight > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else rest * sources[s][0] / weight
        free = free - full if full else set()
    taken, shards = dict.fromkeys(sources, 0), {}
    for r in found:
        assert abs(r["target"] - target[r["source"]]) < 1e-6 and r["source_size"] == sizes[r["source"]]
        times = [0] * r["size"]
        for shard, start, end in r["pieces"]:
            assert 0 <= start < end <= r["size"]
            times[start:end] = [n + 1 for n in times[start:end]]
            taken[r["source"]] += end - start
            shards.setdefault(shard, dict.fromkeys(sources, 0))[r["source"]] += end - start
        assert max(times, default=0) <= 2
    assert all(abs(taken[s] - target[s]) <= 20 for s in sources)  # two and a half blocks
    for shard in shards.values():  # each shard mixes the sources like the whole
        assert all(abs(shard[s] - target[s] / len(shards)) <= 24 for s in sources)
    again = mix_sources(docs.repartition(5), weights, block=8, shard_blocks=100).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert mix_sources(docs.limit(0), weights).count() == 0
