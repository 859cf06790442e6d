"""States of rows over time: versions of master records, and sales as each delivery
batch left them.

Both are tables of ranges.  What held at a date or after a batch is found by comparing it with
the range's ends, so one pass answers the question for many points in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.keys import composite_key, date_key, time_key
from stellate.operators.skew import lookup_joins
from stellate.operators.staging import MasterRules, sale_applied


def master_versions(feed: DataFrame, rules: MasterRules) -> DataFrame:
    """Every version of a master feed's records: ``nk_number``, ``version``, its texts,
    ``valid_from``, and the range of dates from ``since`` until before ``until`` in which it applies.

    An applied write starts a version if a text differs from the write before it; repeated rows
    never do.  A version is valid from the time its write was extracted.  At a date, the highest valid
    version applies, so a version also ends where a later one with an earlier time begins.  The
    first version has no ``since``: it stands for all dates before it.
    """
    writes = Window.partitionBy("nk_number").orderBy("seq")
    texts = F.struct(*rules.values)
    starts = ~texts.eqNullSafe(F.lag(texts).over(writes))
    found = (
        feed.where(rules.applied()).select("nk_number", "seq", *rules.values, "extracted_at", starts.alias("_starts")).where("_starts")
        .withColumn("version", F.row_number().over(writes)))
    later = writes.rowsBetween(1, Window.unboundedFollowing)
    return found.select(
        "nk_number", "version", *rules.values, F.col("extracted_at").alias("valid_from"),
        F.when(F.col("version") > 1, F.col("extracted_at")).alias("since"), F.min("extracted_at").over(later).alias("until"),
    )


def at_sale_date(sales: DataFrame, customers: DataFrame, articles: DataFrame, stores: DataFrame) -> DataFrame:
    """Dated staged sales with the versions of customer, article and store that applied at ``sale_date``.

    The ranges of one number do not overlap, so each sale meets one version of each.  A number with a
    large share of the sales is spread over many tasks.
    """
    lookups = []
    for table, prefix in ((customers, "customer"), (articles, "article"), (stores, "store")):
        renamed = table.select(
            F.col("nk_number").alias(f"_{prefix}"), F.col("version").alias(f"{prefix}_version"),
            F.col("since").alias(f"_{prefix}_since"), F.col("until").alias(f"_{prefix}_until"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in table.columns if c not in ("nk_number", "version", "valid_from", "since", "until")])
        applies = F.coalesce(F.col(f"_{prefix}_since") <= F.col("sale_date"), F.lit(True)) & F.coalesce(
            F.col("sale_date") < F.col(f"_{prefix}_until"), F.lit(True))
        lookups.append((f"{prefix}_number", renamed, f"_{prefix}", applies))
    found = lookup_joins(sales.where(F.col("sale_date").isNotNull()), lookups, "inner", salt_from="id")
    return found.drop(*[f"_{prefix}_{end}" for prefix in ("customer", "article", "store") for end in ("since", "until")])


# Numbers and dimension ids correspond one to one, so these make up a fact's key.
FACT_PARTS = ["customer_number", "article_number", "store_number", "id_dim_date", "id_dim_time"]


def sale_states(resolved: DataFrame) -> DataFrame:
    """Every state that a staged sale has had, with the range of batches after which it held.

    After a batch, a sale has the numbers and measures of its last applied write so far and the date of
    its first.  Columns: ``nk``, ``from_batch``, ``until_batch`` (the batch that ended the state, NULL for the
    present one), the parts of the sale's fact key (NULL date and time if it has no date), the staging ids, ``amount``,
    ``value`` and ``staged``, which orders sales like their staging ids.
    """
    last = ["seq", "customer_number", "article_number", "store_number", "id_customer", "id_article", "id_store", "amount", "price"]
    batches = resolved.where(sale_applied()).groupBy("nk", "batch_no").agg(
        F.max_by(F.struct(*last), "seq").alias("last"), F.min_by(F.struct("seq", "sale_date"), "seq").alias("first"))
    order = Window.partitionBy("nk").orderBy("batch_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = batches.select(
        "nk", F.col("batch_no").alias("from_batch"), F.lead("batch_no").over(order).alias("until_batch"),
        F.max_by("last", "last.seq").over(so_far).alias("last"), F.min_by("first", "first.seq").over(so_far).alias("first"),
        F.min(F.struct("batch_no", "first.seq")).over(so_far).alias("staged"))
    return states.select(
        "nk", "from_batch", "until_batch", *[f"last.{c}" for c in last if c not in ("seq", "price")], F.col("last.price").alias("value"),
        date_key("first.sale_date").alias("id_dim_date"), time_key("first.sale_date").alias("id_dim_time"), "staged")


def fact_changes(states: DataFrame) -> DataFrame:
    """What each delivery batch changed in the sale fact, from a written table of ``sale_states``.

    A key of the fact can only change after a batch that begins or ends a state with this key.  At each such
    batch, the sale staged last holds the key.  Columns: ``batch_no``, ``nk``, ``change`` (inserted, updated or
    deleted), and amount and value before and after.
    """
    key = composite_key("id_customer", "id_article", "id_store", "id_dim_date", F.lpad(F.col("id_dim_time").cast("string"), 4, "0"))
    keyed = states.where(F.col("id_dim_date").isNotNull()).select(
        key.alias("_nk"), "from_batch", "until_batch", "staged", F.struct("amount", "value").alias("held"))
    events = keyed.select(F.col("_nk").alias("nk"), F.explode(F.array("from_batch", "until_batch")).alias("batch_no")).where("batch_no IS NOT NULL")
    active = (F.col("_nk") == F.col("nk")) & (F.col("from_batch") <= F.col("batch_no")) & F.coalesce(
        F.col("batch_no") < F.col("until_batch"), F.lit(True))
    facts = events.distinct().join(keyed, active, "left").groupBy("nk", "batch_no").agg(F.max_by("held", "staged").alias("new"))
    facts = facts.withColumn("old", F.lag("new").over(Window.partitionBy("nk").orderBy("batch_no")))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return facts.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "batch_no", "nk", change.alias("change"), F.col("old.amount").alias("old_amount"), F.col("old.value").alias("old_value"),
        F.col("new.amount").alias("new_amount"), F.col("new.value").alias("new_value"))
