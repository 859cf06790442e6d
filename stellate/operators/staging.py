"""Staging: upsert master and sale change feeds into keyed staging tables.

Rules shared by all feeds:

* A write is *applied* when its required columns are non-null and its
  limited texts fit their declared length (trailing blanks aside); other
  writes are rejected and set aside with a reason.
* Identical repeated rows (same ``seq``) count once.  Because the net effect
  is computed with ``max_by``/``min_by`` over ``seq``, copies never change a
  result and need no separate de-duplication shuffle.
* Writes of one key apply in ``seq`` order: the last applied write wins for
  updatable columns, the first one for insert-only columns.
* A key's staging id is its 1-based rank by the ``(batch_no, seq)`` of its
  first applied write, so ids are dense, unique and never change when later
  batches arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.constraints import too_long
from stellate.operators.merge import PLACED, assign_ids, net_effect, number_rows, place_rows, upsert
from stellate.operators.skew import lookup_joins
from stellate.session import cut_plan

TEXT_LIMIT = 255


class MasterRules:
    """Validation rules and columns of one master feed."""

    def __init__(self, feed: str, values: Sequence[str], required: Sequence[str], limited: Sequence[str]):
        self.feed = feed
        self.values = list(values)
        self.required = list(required)
        self.limited = list(limited)

    def applied(self) -> Column:
        ok = F.lit(True)
        for c in self.required:
            ok = ok & F.col(c).isNotNull()
        for c in self.limited:
            ok = ok & ~too_long(F.col(c), TEXT_LIMIT)
        return ok

    def reason(self) -> tuple[Column, Column]:
        """First failing rule and its column, in rule then schema order."""
        reason, column = F.lit(None).cast("string"), F.lit(None).cast("string")
        checks = [("null", c, F.col(c).isNull()) for c in self.required]
        checks += [("too_long", c, too_long(F.col(c), TEXT_LIMIT)) for c in self.limited]
        for why, col, failed in reversed(checks):
            reason = F.when(failed, F.lit(why)).otherwise(reason)
            column = F.when(failed, F.lit(col)).otherwise(column)
        return reason, column


CUSTOMER_RULES = MasterRules("shopper_feed", ["first_name", "last_name"], ["first_name", "last_name"], ["first_name", "last_name"])
ARTICLE_RULES = MasterRules("product_feed", ["name", "description"], ["name"], ["name", "description"])
STORE_RULES = MasterRules("outlet_feed", ["name"], ["name"], ["name"])

SALE_LAST = ["customer_number", "store_number", "article_number", "price", "amount", "created_by"]
SALE_IDS = ["id_customer", "id_store", "id_article"]


def stage_master(feed: DataFrame, rules: MasterRules) -> DataFrame:
    """Staging table of one master feed from all its writes.

    Columns: ``id, nk_number, <values>, created_by, first_batch`` where
    ``first_batch`` is the batch of the key's first applied write (sales may
    only name keys staged by their own batch).  One shuffle on the key for
    the net effect and one range shuffle to number the keys.
    """
    applied = feed.where(rules.applied())
    net = net_effect(applied, "nk_number", "seq", [*rules.values, "created_by"], order_cols=["batch_no"])
    ranked = assign_ids(net, ["_first_batch_no", "_first_seq"])
    return ranked.select(
        "id", "nk_number", *rules.values, "created_by",
        F.col("_first_batch_no").alias("first_batch"),
    )


def stage_master_increment(staged: DataFrame, batch: DataFrame, rules: MasterRules) -> DataFrame:
    """Load later writes onto an existing staging table.

    Equal to ``stage_master`` over all writes when every write in ``batch``
    comes after those already staged: matched keys take the last write's
    values, new keys get ids above the current maximum in first-write order.
    """
    applied = batch.where(rules.applied())
    net = net_effect(applied, "nk_number", "seq", [*rules.values, "created_by"], order_cols=["batch_no"])
    source = net.select(
        "nk_number", *rules.values, "created_by",
        F.col("_first_batch_no").alias("first_batch"), "_first_seq",
    )
    return upsert(
        staged, source, "nk_number", [*rules.values, "created_by"],
        order_by=["first_batch", "_first_seq"], source_unique=True,
    )


def stage_customers(feed: DataFrame) -> DataFrame:
    return stage_master(feed, CUSTOMER_RULES)


def stage_articles(feed: DataFrame) -> DataFrame:
    return stage_master(feed, ARTICLE_RULES)


def stage_stores(feed: DataFrame) -> DataFrame:
    return stage_master(feed, STORE_RULES)


def _key_table(staged: DataFrame, prefix: str) -> DataFrame:
    return staged.select(
        F.col("nk_number").alias(f"_{prefix}_nk"),
        F.col("id").alias(f"_{prefix}_id"),
        F.col("first_batch").alias(f"_{prefix}_batch"),
    )


def resolve_sale_writes(
    sales: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    articles: DataFrame,
    partitions: int | None = None,
    wait: bool = False,
) -> DataFrame:
    """Every sale write with the staging ids of the customer, store and
    article it names, or NULL where that number was not staged by the
    write's own batch.

    With ``wait``, a write whose numbers are staged later has their ids too, and
    ``applied_batch`` is the batch that brings the last of them, or the write's own.

    Three lookups against key tables; small ones are broadcast after a row
    count, large ones are shuffled with the hot numbers (walk-in customer,
    flagship store, best sellers) salted so no task receives a third of the
    rows.
    """
    lookups = [
        (col, _key_table(table, prefix), f"_{prefix}_nk")
        for prefix, table, col in (
            ("c", customers, "customer_number"),
            ("s", stores, "store_number"),
            ("a", articles, "article_number"),
        )
    ]
    out = lookup_joins(sales, lookups, "left", salt_from="seq", partitions=partitions)
    if wait:
        out = out.withColumn("applied_batch", F.greatest("batch_no", "_c_batch", "_s_batch", "_a_batch"))
        out = out.drop("_c_batch", "_s_batch", "_a_batch")
    for prefix in () if wait else ("c", "s", "a"):
        known = F.col(f"_{prefix}_batch") <= F.col("batch_no")
        out = out.withColumn(f"_{prefix}_id", F.when(known, F.col(f"_{prefix}_id"))).drop(f"_{prefix}_batch")
    return (
        out.withColumnRenamed("_c_id", "id_customer")
        .withColumnRenamed("_s_id", "id_store")
        .withColumnRenamed("_a_id", "id_article")
    )


def sale_applied() -> Column:
    return (
        F.col("price").isNotNull() & F.col("id_customer").isNotNull()
        & F.col("id_store").isNotNull() & F.col("id_article").isNotNull()
    )


def place_sales(resolved: DataFrame, master_ids: bool = True, numbers: bool = True) -> DataFrame:
    """Staging sale table from resolved writes, to be written and then numbered by ``number_rows``.

    The last applied write wins for numbers, measures and the resolved staging ids; the first applied write
    keeps the insert-only ``sale_date``; ids rank keys by first write.

    A fact load finds customer, store and article either by their numbers or by their staging ids.  The rows are
    moved several times, so a table for one such load lacks the others (``master_ids`` or ``numbers`` is false), and
    ``created_by``, which no fact takes from its sale.
    """
    ids, named = SALE_IDS if master_ids else [], SALE_LAST[:3] if numbers else []
    measures = ["price", "amount", "created_by"] if master_ids and numbers else ["price", "amount"]
    # Few writes share a sale number, so whole rows are moved: partial aggregates would be larger, not fewer.
    applied = resolved.where(sale_applied()).repartition("nk")
    net = net_effect(applied, "nk", "seq", [*named, *measures, *ids], ["sale_date"], order_cols=["batch_no"])
    placed = place_rows(net, ["_first_batch_no", "_first_seq"])
    return placed.select("nk", *named, "sale_date", *measures, *ids, F.col("_first_batch_no").alias("first_batch"), *PLACED)


def stage_sales_from_resolved(resolved: DataFrame) -> DataFrame:
    """Staging sale table from resolved writes (see ``place_sales``)."""
    return number_rows(cut_plan(place_sales(resolved), "ids"))


def stage_waiting_sales(resolved: DataFrame) -> DataFrame:
    """Staging sale table from writes that were resolved with ``wait``.

    The columns of ``stage_sales_from_resolved``, and ``staged_batch``, the first batch in which a
    write of the sale was applied, and ``recovered``: none was applied in its own batch.  The last
    write wins and the first keeps ``sale_date`` by ``seq``, in whatever order they were applied.
    """
    applied = resolved.where(sale_applied())
    last = [*SALE_LAST, *SALE_IDS]
    net = applied.groupBy("nk").agg(
        F.max_by(F.struct(*last), "seq").alias("last"), F.min_by(F.struct("sale_date"), "seq").alias("first"),
        F.min(F.struct("applied_batch", "seq")).alias("order"),
        F.every(F.col("applied_batch") > F.col("batch_no")).alias("recovered"))
    ranked = assign_ids(net.select(
        "nk", "last.*", "first.sale_date", F.col("order.applied_batch").alias("staged_batch"),
        F.col("order.seq").alias("_seq"), "recovered"), ["staged_batch", "_seq"])
    return ranked.drop("_seq")


def stage_sales(sales: DataFrame, customers: DataFrame, stores: DataFrame, articles: DataFrame) -> DataFrame:
    """Resolve sale writes to staged masters and upsert them by sale number."""
    return stage_sales_from_resolved(resolve_sale_writes(sales, customers, stores, articles))


def stage_sales_increment(staged: DataFrame, resolved: DataFrame) -> DataFrame:
    """Load the sales that a batch writes onto the earlier staging state.

    ``resolved`` has all their resolved writes so far.  Sales that are staged keep their
    id; new ones get ids above the maximum.
    """
    applied = resolved.where(sale_applied())
    net = net_effect(
        applied, "nk", "seq", [*SALE_LAST, *SALE_IDS], ["sale_date"], order_cols=["batch_no"]
    )
    source = net.select(
        "nk", *SALE_LAST, *SALE_IDS, "sale_date",
        F.col("_first_batch_no").alias("first_batch"), "_first_seq",
    )
    return upsert(
        staged, source, "nk", [*SALE_LAST, *SALE_IDS, "sale_date"],
        order_by=["first_batch", "_first_seq"], source_unique=True,
    )


# --- Quarantine ---------------------------------------------------------

QUARANTINE_COLUMNS = ["feed", "seq", "natural_key", "reason", "column"]


def quarantine_master(feed: DataFrame, rules: MasterRules) -> DataFrame:
    """Rejected writes of a master feed with the first failed rule."""
    reason, column = rules.reason()
    return (
        feed.select(F.col("seq"), F.col("nk_number").alias("natural_key"), reason.alias("reason"), column.alias("column"))
        .where(F.col("reason").isNotNull())
        .select(F.lit(rules.feed).alias("feed"), "seq", "natural_key", "reason", "column")
        .dropDuplicates(["seq"])
    )


def quarantine_sales(resolved: DataFrame) -> DataFrame:
    """Rejected sale writes: missing price, or a customer, store or article
    number not staged by the write's batch (checked in that order)."""
    checks = [
        ("null", "price", F.col("price").isNull()),
        ("unknown_customer", "customer_number", F.col("id_customer").isNull()),
        ("unknown_store", "store_number", F.col("id_store").isNull()),
        ("unknown_article", "article_number", F.col("id_article").isNull()),
    ]
    reason, column = F.lit(None).cast("string"), F.lit(None).cast("string")
    for why, col, failed in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
        column = F.when(failed, F.lit(col)).otherwise(column)
    return (
        resolved.select("seq", F.col("nk").alias("natural_key"), reason.alias("reason"), column.alias("column"))
        .where(F.col("reason").isNotNull())
        .select(F.lit("sale_feed").alias("feed"), "seq", "natural_key", "reason", "column")
        .dropDuplicates(["seq"])
    )
