"""Erasing customers from a warehouse while its totals stay right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.skew import lookup_joins
from stellate.plans.pipeline import ERASED, STAR
from stellate.sources.versions import TableStore

# Tables with rows about customers, and those that only pass rows on from one step to the next.
HELD = ("stage_customer", "stage_sale", "quarantine", "dim_customer", "fact_sale")
PASSING = ("resolved_sale_writes", "sale_grain")


def anonymous_facts(fact: DataFrame, ids: DataFrame) -> DataFrame:
    """The fact with the rows of the customers ``ids`` (column ``id``) moved to customer 0.

    Rows that then share a key become one, with amount and value summed.
    """
    gone = ids.select(F.col("id").alias("_id"), F.lit(True).alias("_gone"))
    marked = lookup_joins(fact, [("id_dim_customer", gone, "_id")], "left", salt_from="nk")
    nobody = F.col("_gone").isNotNull() | (F.col("id_dim_customer") == 0)
    moved = marked.where(nobody).withColumn("nk", F.concat(F.lit("0."), F.substring_index("nk", ".", -4)))
    sums = moved.groupBy("nk").agg(
        F.min("id").alias("id"), F.lit(0).cast("long").alias("id_dim_customer"),
        *[F.first(c).alias(c) for c in ("id_dim_article", "id_dim_store", "id_dim_date", "id_dim_time")],
        F.sum("amount").alias("amount"), F.sum("value").alias("value"),
        F.max("created_at").alias("created_at"), F.max("created_by").alias("created_by"))
    return marked.where(~nobody).select(fact.columns).unionByName(sums)


def erase(store: TableStore, numbers: DataFrame) -> list[str]:
    """Erase the customers ``numbers`` (column ``nk_number``) from the warehouse that nightly jobs load into ``store``.

    Their numbers and names leave staging, quarantine, the dimension and the fact; their facts stay as those
    of customer 0.  Numbers that no customer has are ignored.  The table ``erased_customer`` keeps the bare
    numbers, since later loads of the same feeds have to know whom to leave out.

    Older table versions are removed if ``store`` wrote them itself.  The folders of all others are
    returned: they still hold the customers, and whoever runs the warehouse has to delete them.
    """
    tables = store.published("star")
    staged = store.read("stage_customer")
    earlier = store.published(ERASED)
    gone = staged.join(numbers.select("nk_number").distinct(), "nk_number", "left_semi").select("nk_number", "first_batch")
    if earlier:
        gone = gone.unionByName(store.read(ERASED, earlier[ERASED]))
    erased = store.write(gone, ERASED)
    store.publish(ERASED, {ERASED: erased})  # first, so that no load brings them back should this job stop here
    gone = store.read(ERASED, erased)

    def without(table: DataFrame, column: str) -> DataFrame:
        marks = gone.select(F.col("nk_number").alias("_number"), F.lit(True).alias("_gone"))
        return lookup_joins(table, [(column, marks, "_number")], "left", salt_from=column).where("_gone IS NULL").drop("_gone")

    dim = store.read("dim_customer", tables["dim_customer"])
    sales = store.read("stage_sale")
    quarantine = store.read("quarantine")
    of_customers = F.col("feed") == "shopper_feed"
    ids = dim.join(gone.withColumnRenamed("nk_number", "nk"), "nk", "left_semi")
    after = {
        "stage_customer": without(staged, "nk_number"),
        "stage_sale": without(sales, "customer_number"),
        "quarantine": without(quarantine.where(of_customers), "natural_key").unionByName(quarantine.where(~of_customers)),
        "dim_customer": without(dim, "nk"),
        "fact_sale": anonymous_facts(store.read("fact_sale", tables["fact_sale"]), ids),
    }
    written = {name: store.write(after[name], name) for name in HELD}
    store.publish("star", {name: written.get(name, tables[name]) for name in STAR})
    old = [(name, version) for name in (*HELD, *PASSING) for version in store.versions(name) if version != written.get(name)]
    return [store.version_path(*version) for version in old if not store.remove(*version)]
