"""Warehouse loads: type 1 dimensions and the sale fact.

Each load takes the current target (``None`` for an empty table) and staging,
and returns the target's next state.  Nothing is deleted: keys missing from
staging keep their rows, and a sale that moves to another grain key leaves
its old fact row behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.keys import composite_key, date_key, time_key
from stellate.operators.constraints import check_not_null, check_unique
from stellate.operators.merge import assign_ids, upsert
from stellate.operators.skew import PLACE, lookup_joins
from stellate.specs import DIM_ARTICLE, DIM_CUSTOMER, DIM_STORE, FACT_SALE, TableSpec

LOADER = "etl"


def _dimension_source(staging: DataFrame, copied: Sequence[str], now: datetime) -> DataFrame:
    return staging.select(
        F.col("id").alias("_stage_id"),
        F.col("nk_number").alias("nk"),
        *copied,
        F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(LOADER).alias("created_by"),
    )


def load_dimension(
    spec: TableSpec, dim: DataFrame | None, staging: DataFrame, copied: Sequence[str], now: datetime
) -> DataFrame:
    """Generic type 1 dimension load.

    Into an empty dimension the ids equal the staging ids.  Onto an existing
    one, staged keys overwrite the copied attributes (NULLs included) and are
    restamped, unstaged rows stay, and new keys get ids above the maximum in
    staging-id order.
    """
    source = _dimension_source(staging, copied, now)
    if dim is None:
        return source.select(F.col("_stage_id").alias("id"), *[c for c in spec.names if c != "id"])
    return upsert(dim, source, "nk", spec.update_cols, order_by=["_stage_id"], source_unique=True)


def load_dim_customer(dim: DataFrame | None, staging: DataFrame, now: datetime) -> DataFrame:
    return load_dimension(DIM_CUSTOMER, dim, staging, ["first_name", "last_name"], now)


def load_dim_article(dim: DataFrame | None, staging: DataFrame, now: datetime) -> DataFrame:
    return load_dimension(DIM_ARTICLE, dim, staging, ["name", "description"], now)


def load_dim_store(dim: DataFrame | None, staging: DataFrame, now: datetime) -> DataFrame:
    return load_dimension(DIM_STORE, dim, staging, ["name"], now)


def dimension_checks(spec: TableSpec, dim: DataFrame) -> dict[str, DataFrame]:
    """Violations of a dimension's declared rules, by rule name.

    ``nk`` uniqueness and not-null columns are hard rules; uniqueness of
    other columns (customer names, store names) is reported only.
    """
    out = {
        "nk_unique": check_unique(dim, ["nk"], spec.name),
        "not_null": check_not_null(dim, [c for c in spec.not_null if c != "nk"], "nk", spec.name),
    }
    for cols in spec.unique:
        if list(cols) != ["nk"]:
            out["unique_" + "_".join(cols)] = check_unique(dim, list(cols), spec.name)
    return out


def key_parts() -> dict[str, Column]:
    """What a staged sale's fact key is made of."""
    ids = {name: F.col(f"id_{name}") for name in ("customer", "article", "store")}
    return {**ids, "day": date_key("sale_date"), "minute": time_key("sale_date")}


def sale_grain(
    sales: DataFrame,
    dim_customer: DataFrame,
    dim_article: DataFrame,
    dim_store: DataFrame,
    key_mode: str = "natural",
    zone: str = "UTC",
    partitions: int | None = None,
    keep_place: bool = False,
    grouped: bool = True,
) -> DataFrame:
    """Staged sales with a sale date, matched to the three dimensions and
    carrying the ids that make up their grain key (see ``grain_key``).

    ``key_mode='natural'`` goes from the sale's business numbers to each
    dimension's ``nk``; ``'id'`` matches the staging ids to dimension ids
    directly and silently drops sales whose id is absent.

    With ``keep_place``, the columns ``PLACE`` tell where the joins have left the rows: sales of one grain key are
    together, so grouping them shuffles no row.  A table that is to be written does not need them.  It is not
    ``grouped`` next either, so its sales of frequent articles need not be shuffled.
    """
    dated = sales.where(F.col("sale_date").isNotNull())
    if key_mode == "natural":
        pairs = [("customer_number", dim_customer, "c"), ("article_number", dim_article, "a"), ("store_number", dim_store, "s")]
        small_key = "nk"
    elif key_mode == "id":
        pairs = [("id_customer", dim_customer, "c"), ("id_article", dim_article, "a"), ("id_store", dim_store, "s")]
        small_key = "id"
    else:
        raise ValueError(f"unknown key_mode {key_mode!r}")
    lookups = [
        (col, dim.select(F.col(small_key).alias(f"_{prefix}_k"), F.col("id").alias(f"_{prefix}_dim")), f"_{prefix}_k")
        for col, dim, prefix in pairs
    ]
    # The day and minute take less room than the date, so they go through the joins in its place.
    keyed = dated.select(
        "id", "nk", *[col for col, _, _ in pairs], "amount", "price",
        date_key("sale_date", zone).alias("id_dim_date"), time_key("sale_date", zone).alias("id_dim_time"))
    key = [*[col for col, _, _ in pairs], "id_dim_date", "id_dim_time"]  # one to one with the grain key
    out = lookup_joins(keyed, lookups, "inner", salt_from=key, partitions=partitions, keep_place=keep_place, salted=grouped)
    return out.select(
        F.col("id").alias("_sale_id"),
        F.col("nk").alias("_sale_nk"),
        F.col("_c_dim").alias("id_dim_customer"),
        F.col("_a_dim").alias("id_dim_article"),
        F.col("_s_dim").alias("id_dim_store"),
        "id_dim_date",
        "id_dim_time",
        "amount",
        F.col("price").alias("value"),
        *[c for c in PLACE if c in out.columns],
    )


GRAIN_IDS = ["id_dim_customer", "id_dim_article", "id_dim_store", "id_dim_date", "id_dim_time"]
GRAIN_VALUES = [*GRAIN_IDS, "amount", "value"]


def grain_key() -> Column:
    """The text of a fact's key.  It is long, so rows are grouped and moved by its ids, and it is added last."""
    *ids, minute = GRAIN_IDS
    return composite_key(*ids, F.lpad(F.col(minute).cast("string"), 4, "0"))


def _winners(grain: DataFrame) -> DataFrame:
    """The ids, amount and value of the last staged sale of each grain key."""
    last = F.max(F.struct("_sale_id", "amount", "value")).alias("w")
    return grain.groupBy(*GRAIN_IDS, *[c for c in PLACE if c in grain.columns]).agg(last).select(*GRAIN_IDS, "w.amount", "w.value", "w._sale_id")


def _stamped(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.select("*", grain_key().alias("nk"), F.lit(now).cast("timestamp").alias("created_at"), F.lit(LOADER).alias("created_by"))


def fact_rows(grain: DataFrame, now: datetime, on_duplicate: str = "last") -> DataFrame:
    """One row per grain key: among sales sharing a key the one with the
    highest staging sale id wins (``on_duplicate='error'`` raises instead)."""
    if on_duplicate == "error":
        dup = grain.groupBy(*GRAIN_IDS).count().where("count > 1").select(grain_key().alias("nk")).limit(1).collect()
        if dup:
            raise ValueError(f"fact key shared by several sales: {dup[0]['nk']}")
    return _stamped(_winners(grain), now).select("nk", *GRAIN_VALUES, "created_at", "created_by", "_sale_id")


def load_fact_from_grain(fact: DataFrame | None, grain: DataFrame, now: datetime, on_duplicate: str = "last") -> DataFrame:
    """The sale fact's next state from the sale grain (see ``sale_grain``).

    New rows get unique ids above the current maximum, numbered by the
    winning staging sale id; matched keys take the new measures and stamp and
    keep their id and dimension keys.
    """
    rows = fact_rows(grain, now, on_duplicate)
    if fact is None:
        numbered = assign_ids(rows.select(*GRAIN_VALUES, "_sale_id"), ["_sale_id", *GRAIN_IDS])
        return _stamped(numbered, now).select(*FACT_SALE.names)
    return upsert(fact, rows, "nk", FACT_SALE.update_cols, order_by=["_sale_id"], source_unique=True)


def load_fact_sale(
    fact: DataFrame | None,
    sales: DataFrame,
    dim_customer: DataFrame,
    dim_article: DataFrame,
    dim_store: DataFrame,
    now: datetime,
    key_mode: str = "natural",
    on_duplicate: str = "last",
    zone: str = "UTC",
) -> DataFrame:
    """Join staged sales to the dimensions, derive the keys and upsert the
    measures into the fact (``fact`` is ``None`` for an empty table)."""
    grain = sale_grain(sales, dim_customer, dim_article, dim_store, key_mode, zone, keep_place=True)
    return load_fact_from_grain(fact, grain, now, on_duplicate)


def null_date_sales(sales: DataFrame) -> DataFrame:
    """Staged sales the fact load cannot key (no sale date)."""
    return sales.where(F.col("sale_date").isNull()).select("id", "nk")


def fact_key_collisions(grain: DataFrame) -> DataFrame:
    """Grain keys produced by two or more staged sales, with the winner."""
    return grain.groupBy(*GRAIN_IDS).agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("_sale_nk").alias("min_sale_nk"),
        F.max("_sale_nk").alias("max_sale_nk"),
        F.max_by("_sale_nk", "_sale_id").alias("winner_sale_nk"),
    ).where("sales > 1").select(grain_key().alias("nk"), "sales", "min_sale_nk", "max_sale_nk", "winner_sale_nk")
