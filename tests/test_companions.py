"""Articles bought together against counting all pairs, on made-up baskets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stellate.operators.companions import common_baskets, companions


def baskets_of(seed: int) -> dict[int, set[int]]:
    """Baskets of one to six articles, one of all forty, and one article that is in most of them."""
    rng = random.Random(seed)
    baskets = {b: {rng.randrange(40) for _ in range(rng.randint(1, 6))} | ({7} if rng.random() < 0.7 else set()) for b in range(200)}
    return baskets | {200: set(range(40))}


@pytest.mark.parametrize("part", [3, 64])
def test_equal_all_pairs(spark, part):
    baskets = baskets_of(part)
    items = spark.createDataFrame([(b, a) for b, articles in baskets.items() for a in articles], "basket long, article long")
    both = Counter(pair for articles in baskets.values() for pair in combinations(sorted(articles), 2))
    assert {(r.low, r.high): r.baskets for r in common_baskets(items, part).collect()} == both
    total = Counter(a for articles in baskets.values() for a in articles)
    near = defaultdict(list)
    for (a, b), n in both.items():
        if n >= 3:
            similarity = n / (total[a] + total[b] - n)
            near[a].append((-similarity, b, n))
            near[b].append((-similarity, a, n))
    want = {(a, rank): (b, n, -s) for a, found in near.items() for rank, (s, b, n) in enumerate(sorted(found)[:4], 1)}
    assert {(r.article, r["rank"]): (r.companion, r.baskets, r.similarity) for r in companions(items, 4).collect()} == want


def test_no_baskets(spark):
    assert companions(spark.createDataFrame([], "basket long, article long")).count() == 0
