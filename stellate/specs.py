"""Declared schemas and table specifications.

A ``TableSpec`` is the single place where a load is driven by metadata: it
names the natural key, the columns an upsert overwrites, the declared
defaults, and the not-null, unique and length rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS, NTZ, D = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# --- Source feeds: change logs, one row per write of a record -------------
SHOPPER_FEED = schema(
    ("nk_number", L), ("batch_no", I), ("seq", L), ("first_name", S),
    ("last_name", S), ("created_by", S), ("extracted_at", TS),
)
PRODUCT_FEED = schema(
    ("nk_number", L), ("batch_no", I), ("seq", L), ("name", S),
    ("description", S), ("created_by", S), ("extracted_at", TS),
)
OUTLET_FEED = schema(
    ("nk_number", L), ("batch_no", I), ("seq", L), ("name", S),
    ("created_by", S), ("extracted_at", TS),
)
SALE_FEED = schema(
    ("nk", L), ("batch_no", I), ("seq", L), ("customer_number", L),
    ("store_number", L), ("article_number", L), ("sale_date", TS),
    ("price", L), ("amount", L), ("created_by", S), ("received_at", TS),
)

FEED_SCHEMAS = {
    "shopper_feed": SHOPPER_FEED,
    "product_feed": PRODUCT_FEED,
    "outlet_feed": OUTLET_FEED,
    "sale_feed": SALE_FEED,
}

# --- Job catalog snapshots -------------------------------------------------
FLOW_TEMPLATE = schema(
    ("id", L), ("nk", S), ("type", S), ("template_src", S),
    ("created_at", TS), ("created_by", S),
)
FLOW = schema(
    ("id", L), ("dag_id", S), ("dag_start_date", S), ("id_template", L),
    ("created_at", TS), ("created_by", S),
)
FLOW_STEP = schema(
    ("id", L), ("name", S), ("id_template", L), ("cmd", S),
    ("created_at", TS), ("created_by", S),
)
FLOW_LINK = schema(
    ("id", L), ("id_dag", L), ("id_task", L), ("nk", S), ("airflow_conn", S),
    ("config", S), ("active", B), ("created_at", TS), ("created_by", S),
)
STEP_EDGE = schema(
    ("id", L), ("nk", S), ("parent", L), ("child", L), ("depth", L),
    ("created_at", TS), ("created_by", S),
)
FLOW_SCHEDULE = schema(
    ("id", L), ("name", S), ("id_dag", L), ("active", B), ("execute_at", S),
    ("created_at", TS), ("created_by", S),
)

CATALOG_SCHEMAS = {
    "flow_template": FLOW_TEMPLATE,
    "flow": FLOW,
    "flow_step": FLOW_STEP,
    "flow_link": FLOW_LINK,
    "step_edge": STEP_EDGE,
    "flow_schedule": FLOW_SCHEDULE,
}


@dataclass(frozen=True)
class TableSpec:
    """Declared shape and rules of one stored table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    update_cols: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return schema(*self.columns)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


# --- Warehouse tables ------------------------------------------------------
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (("id", L), ("nk", L), ("first_name", S), ("last_name", S), ("created_at", TS), ("created_by", S)),
    key=("nk",),
    update_cols=("first_name", "last_name", "created_at", "created_by"),
    not_null=("nk", "first_name", "last_name"),
    unique=(("nk",), ("first_name",), ("last_name",)),
)
DIM_ARTICLE = TableSpec(
    "dim_article",
    (("id", L), ("nk", L), ("name", S), ("description", S), ("created_at", TS), ("created_by", S)),
    key=("nk",),
    update_cols=("name", "description", "created_at", "created_by"),
    not_null=("nk", "name"),
    unique=(("nk",),),
)
DIM_STORE = TableSpec(
    "dim_store",
    (("id", L), ("nk", L), ("name", S), ("created_at", TS), ("created_by", S)),
    key=("nk",),
    update_cols=("name", "created_at", "created_by"),
    not_null=("nk", "name"),
    unique=(("nk",), ("name",)),
)
FACT_SALE = TableSpec(
    "fact_sale",
    (
        ("id", L), ("nk", S), ("id_dim_customer", L), ("id_dim_article", L),
        ("id_dim_store", L), ("id_dim_date", I), ("id_dim_time", I),
        ("amount", L), ("value", L), ("created_at", TS), ("created_by", S),
    ),
    key=("nk",),
    update_cols=("amount", "value", "created_at", "created_by"),
    not_null=(
        "nk", "id_dim_customer", "id_dim_article", "id_dim_store",
        "id_dim_date", "id_dim_time", "amount", "value",
    ),
    unique=(("nk",),),
)

FACT_COLUMNS = [
    "nk", "id_dim_customer", "id_dim_article", "id_dim_store", "id_dim_date",
    "id_dim_time", "amount", "value",
]

# Stands for everybody who buys without a customer card.
WALK_IN_CUSTOMER = 999999999
