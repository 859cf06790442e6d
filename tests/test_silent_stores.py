"""Silences of made-up stores, for several ways to deal their writes to micro-batches."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from stellate.session import run_folder
from stellate.sources.versions import TableStore
from stellate.streaming.silent_stores import SilenceWatch

START = datetime(2005, 3, 1, tzinfo=timezone.utc)
WEEK = timedelta(days=7)


def silences(writes):
    """Store and borders of each silence, in whole microseconds since START."""
    times = defaultdict(set)
    for store, at in writes:
        times[store].add(at)
    now = max(at for _, at in writes)
    found = set()
    for store, ats in times.items():
        ordered = sorted(ats)
        found |= {(store, a, b) for a, b in zip(ordered, ordered[1:]) if b - a > WEEK}
        if now - ordered[-1] > WEEK:
            found.add((store, ordered[-1], None))
    return found


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_any_micro_batches(spark, batches):
    """Store 1 pauses for exactly a week, store 2 for a microsecond more; others pause at random."""
    rng = random.Random(batches)
    writes = [(1, START), (1, START + WEEK), (2, START), (2, START + WEEK + timedelta(microseconds=1))]
    writes += [(rng.randrange(3, 9), START + timedelta(seconds=rng.randrange(80 * 86400))) for _ in range(60)]
    writes += writes[:20]
    rng.shuffle(writes)
    watch = SilenceWatch(TableStore(spark, run_folder(spark, "silences")))
    watch.deliveries.parts = 2
    seen = []
    for epoch in range(batches):
        part = writes[epoch::batches]
        seen += part
        rows = spark.createDataFrame(part, "store_number long, received_at timestamp")
        watch.apply(rows, epoch)
        watch.apply(rows, epoch)  # replayed
        now = {(r.store_number, *(t and t.astimezone(timezone.utc) for t in (r.silent_from, r.silent_until))) for r in watch.silences().collect()}
        assert now == silences(seen)
