"""Customers that were probably entered twice: similar names within a few delivery batches.

Distinct names are compared, never all customers.  Two names with at most two edits between them
have a common form after at most two deletions from each, so equal forms find all candidates.
Customers then meet the names similar to theirs through totals for each name and batch.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.session import cut_plan

EDITS = 2


def plain_name(*parts: Column) -> Column:
    """Names joined by a blank, without accents, in lower case, each run of white space as one blank."""

    @F.pandas_udf("string")
    def bare(names: pd.Series) -> pd.Series:
        def one(name: str) -> str:
            text = unicodedata.normalize("NFD", name)
            return " ".join("".join(c for c in text if unicodedata.category(c) != "Mn").lower().split())
        return names.map(one, na_action="ignore")

    return bare(F.concat_ws(" ", *parts))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct names with at most ``EDITS`` edits: ``name``, ``other`` and ``edits``, equal names among them.

    A name of n characters has about n * n / 2 forms, of which only hashes are compared.
    """

    @F.pandas_udf("array<string>")
    def forms(names: pd.Series) -> pd.Series:
        def one(name: str) -> list[str]:
            found = newest = {name}
            for _ in range(EDITS):
                newest = {form[:i] + form[i + 1:] for form in newest for i in range(len(form))}
                found = found | newest
            return list(found)
        return names.map(one)

    formed = cut_plan(names.select("name", F.explode(forms("name")).alias("form")).select("name", F.xxhash64("form").alias("form")), "forms")
    pairs = formed.join(formed.select(F.col("name").alias("other"), "form"), "form").where("name <= other").select("name", "other").distinct()
    edits = F.levenshtein("name", "other", EDITS)
    pairs = cut_plan(pairs.select("name", "other", edits.alias("edits")).where("edits >= 0"), "names")
    return pairs.unionByName(pairs.where("name != other").select(F.col("other").alias("name"), F.col("name").alias("other"), "edits"))


def earlier_records(customers: DataFrame, days: int) -> DataFrame:
    """For each customer, the customers entered before with a similar name, at most ``days`` batches earlier.

    ``customers`` has ``id`` (in the order of entry), ``nk_number``, ``batch`` and ``name``.  Columns: ``nk_number``, ``earlier_nk`` with the
    fewest edits and then the highest id, its ``edits``, and ``candidates``, the number of all.
    """
    customers = cut_plan(customers.select("id", "nk_number", "batch", "name"), "customers")
    pairs = similar_names(customers.select("name").distinct())
    # The best of a name in a batch is the last one entered; only one row for each name and batch goes on.
    entered = customers.groupBy(F.col("name").alias("other"), F.col("batch").alias("_batch")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "nk_number")).alias("last"))
    near = cut_plan(pairs.join(entered, "other"), "near")

    def best(edits: Column, last: Column) -> Column:
        return F.struct(edits.alias("edits"), (-last["id"]).alias("order"), last["nk_number"].alias("earlier_nk"))

    # Batches before: the same for all customers of a name and batch.
    groups = customers.select("name", "batch").distinct().withColumn("_batch", F.explode(F.sequence(F.col("batch") - days, F.col("batch") - 1)))
    before = groups.join(near, ["name", "_batch"]).groupBy("name", "batch").agg(
        F.sum("n").alias("n"), F.min(best(F.col("edits"), F.col("last"))).alias("best"))
    # The same batch: in the order of entry, among the customers of this day with a name similar to this one.
    today = near.select("name", "other", "edits", F.col("_batch").alias("batch")).join(customers.select("name", "batch").distinct(), ["name", "batch"])
    rows = today.join(customers.select("id", "nk_number", "batch", F.col("name").alias("other")), ["other", "batch"])
    so_far = Window.partitionBy("name", "batch").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "name", "other", "batch", "nk_number", F.count(F.lit(1)).over(so_far).alias("_n"),
        F.min(best(F.col("edits"), F.struct("id", "nk_number"))).over(so_far).alias("_best")).where("name = other")
    found = rows.join(before, ["name", "batch"], "left").select(
        "nk_number", F.least("best", "_best").alias("best"), (F.coalesce("n", F.lit(0)) + F.col("_n")).alias("candidates"))
    return found.where("candidates > 0").select("nk_number", "best.earlier_nk", "best.edits", "candidates")
