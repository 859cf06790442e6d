"""Forecasts of made-up monthly totals."""

from __future__ import annotations

import random

from stellate.operators.forecast import forecast_months

FIRST = 2009 * 12 + 6
SCHEMA = "store long, month int, value long"


def test_forecasts_know_the_season_but_not_the_future(spark):
    """Forty stores sell three times as much in December, with much noise; one opened late and one closed long ago."""
    rng = random.Random(5)
    rows = [(s, m, int(100 * s * (3 if m % 12 == 11 else 1) * rng.uniform(0.3, 1.7))) for s in range(1, 41) for m in range(FIRST - 40, FIRST + 12)]
    rows += [(50, FIRST - 2, 700), (51, FIRST - 60, 10), (52, FIRST + 1, 5)]
    found = {(r.store, r.month): r for r in forecast_months(spark.createDataFrame(rows, SCHEMA), FIRST).collect()}
    assert len(found) == 42 * 12 and all(r.forecast is not None for r in found.values())
    sold = {(s, m): v for s, m, v in rows}
    assert all(r.actual == sold.get(k, 0) for k, r in found.items())
    errors = sum(abs(r.forecast - r.actual) for r in found.values())
    assert errors < 0.9 * sum(abs(sold.get((s, m - 12), 0) - r.actual) for (s, m), r in found.items())
    assert found[51, FIRST].forecast == 0 and 300 < sum(found[50, m].forecast for m in range(FIRST, FIRST + 12)) / 12 < 400
    past = forecast_months(spark.createDataFrame([r for r in rows if r[1] < FIRST], SCHEMA), FIRST).collect()
    assert {(r.store, r.month): r.forecast for r in past} == {k: r.forecast for k, r in found.items()}
    assert forecast_months(spark.createDataFrame([], SCHEMA), FIRST).count() == 0
