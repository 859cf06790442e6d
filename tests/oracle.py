"""Compare a DataFrame with a reference SQL statement run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "shopper_feed", "product_feed", "outlet_feed", "sale_feed", "flow_template", "flow",
    "flow_step", "flow_link", "step_edge", "flow_schedule",
)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    got, want = rows_of_df(df), rows_of_sql(con, sql)
    if got == want:
        return ""
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}"
