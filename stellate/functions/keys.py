"""Scalar key functions: composite grain keys and date and time keys.

Date and time keys are computed from the instant in a named zone by integer
arithmetic on microseconds, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_micros(ts, zone: str = "UTC") -> Column:
    """Microseconds of the wall-clock time in ``zone`` counted from the epoch."""
    ts = _c(ts)
    if zone.upper() != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.unix_micros(ts)


def local_date(ts, zone: str = "UTC") -> Column:
    """The calendar date of an instant in ``zone``."""
    micros, day = local_micros(ts, zone), F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def minute_of_day(ts, zone: str = "UTC") -> Column:
    """Minute of the day (0-1439) in ``zone``; seconds are dropped."""
    micros = local_micros(ts, zone)
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")


def date_key(ts, zone: str = "UTC") -> Column:
    """``yyyyMMdd`` of the instant in ``zone`` as an integer."""
    d = local_date(ts, zone)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts, zone: str = "UTC") -> Column:
    """``HHmm`` of the instant in ``zone`` as an integer (09:05 is 905)."""
    m = minute_of_day(ts, zone)
    return (F.floor(m / 60) * 100 + F.pmod(m, F.lit(60))).cast("int")


def composite_key(*cols, sep: str = ".") -> Column:
    """Values joined by ``sep`` as text; any NULL part makes the key NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c).cast("string"))
    return F.concat(*parts)


def fact_key(customer_id, article_id, store_id, ts, zone: str = "UTC") -> Column:
    """Grain key of a sale fact: ``customer.article.store.yyyyMMdd.HHmm``
    with undecorated ids and a four-digit time, e.g. ``1.2.1.20050304.0905``.
    """
    t = time_key(ts, zone)
    return composite_key(
        customer_id, article_id, store_id, date_key(ts, zone), F.lpad(t.cast("string"), 4, "0")
    )
