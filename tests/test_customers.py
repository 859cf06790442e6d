"""Customer reports against plain versions of themselves, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stellate.operators.similar_names import earlier_records, plain_name
from stellate.plans.customer_jobs import active_customers, customer_summaries


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_names_equal_all_pairs(spark, seed):
    """Half of the customers have one name; the others have short random ones, two of them no letter."""
    rng = random.Random(seed)
    names = ["ann lee" if rng.random() < 0.5 else "".join(rng.choice("anle é𝄞") for _ in range(rng.randint(1, 9))) for _ in range(150)] + ["", "a"]
    batches = sorted(rng.randrange(30) for _ in names)
    rows = [(i, 1000 - i, batch, name) for i, (batch, name) in enumerate(zip(batches, names), 1)]
    want = {}
    for i, number, batch, name in rows:
        near = [(edits(name, n), -j, m) for j, m, b, n in rows if j < i and batch - b <= 7 and edits(name, n) <= 2]
        if near:
            want[number] = (min(near)[2], min(near)[0], len(near))
    found = earlier_records(spark.createDataFrame(rows, "id long, nk_number long, batch int, name string"), 7).collect()
    assert {r.nk_number: (r.earlier_nk, r.edits, r.candidates) for r in found} == want and len(found) == len(want)


def test_names_are_compared_without_their_dress(spark):
    rows = spark.createDataFrame([(" JOSÉ ", "de\t la  Cruz"), ("José", "")], "a string, b string")
    assert [r[0] for r in rows.select(plain_name(F.col("a"), F.col("b"))).collect()] == ["jose de la cruz", "jose"]


def test_active_customers(spark):
    """Store 1 pauses for more than a year; a later batch only adds to the summaries."""
    rng = random.Random(3)
    facts = [(rng.choice([1, 5]), 1, rng.choice([20050102, 20050215, 20070330]), rng.randrange(70)) for _ in range(300)]
    facts += [(2, 2, 20060101 + 100 * (i % 12), i // 2) for i in range(5000)]
    table = spark.createDataFrame(facts, "from_batch int, id_store long, id_dim_date int, id_customer long")
    summaries = customer_summaries(table.where("from_batch < 5")).unionByName(customer_summaries(table.where("from_batch = 5")))
    months = defaultdict(set)
    for _, store, day, customer in facts:
        months[store, day // 10000 * 12 + day // 100 % 100 - 1].add(customer)
    first = {store: min(m for s, m in months if s == store) for store in (1, 2)}
    want = {
        (store, f"{m // 12:04d}/{m % 12 + 1:02d}"): len(set().union(*(months.get((store, k), set()) for k in range(m - 11, m + 1))))
        for store in first for m in range(first[store], 2007 * 12 + 3)}
    found = {(r.id_dim_store, r.yearmonth): r.customers for r in active_customers(summaries).collect()}
    assert set(found) == set(want) and 0 in want.values()
    assert all(found[k] == n if n < 100 else abs(found[k] - n) <= 0.05 * n for k, n in want.items())
    assert active_customers(summaries.limit(0)).count() == 0
