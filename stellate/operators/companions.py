"""Articles that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators.skew import lookup_joins
from stellate.session import cut_plan

PART = 64  # articles


def common_baskets(items: DataFrame, part: int = PART) -> DataFrame:
    """How many baskets hold both articles of a pair: ``low < high, baskets``.

    ``items`` has one row for each ``basket`` and ``article``.  A basket of more than ``part`` articles is
    cut into parts, and each pair of parts is a group of its own, so that no task has to pair off a large
    basket alone.  Pairs are added up before they are shuffled.
    """
    sizes = items.groupBy("basket").agg(F.count("*").alias("size")).where(F.col("size") > part)
    parts = F.ceil(F.coalesce("size", F.lit(1)) / part)
    cut = items.join(sizes, "basket", "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("article"), F.col("parts")))
    groups = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).groupBy(
        "basket", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))

    def articles_of(side: str) -> Column:
        return F.transform(F.filter("articles", lambda x: x["part"] == F.col(side)), lambda x: x["article"])

    pairs = groups.agg(F.collect_list(F.struct("part", "article")).alias("articles")).where(F.size("articles") > 1).select(
        "a", "b", F.explode(articles_of("a")).alias("one"), articles_of("b").alias("others"),
    ).select("a", "b", "one", F.explode("others").alias("two")).where("a < b OR one < two")
    return pairs.groupBy(F.least("one", "two").alias("low"), F.greatest("one", "two").alias("high")).agg(F.count("*").alias("baskets"))


def companions(items: DataFrame, k: int = 10, least: int = 3) -> DataFrame:
    """The ``k`` articles most similar to each: ``article, rank, companion, baskets, similarity``.

    Similarity is the number of baskets with both articles divided by the number with either.  Pairs with fewer
    than ``least`` common baskets do not count; on ties the lower article comes first.
    """
    counts = cut_plan(items.groupBy("article").agg(F.count("*").alias("total")).where(F.col("total") >= least), "articles")
    frequent = lookup_joins(items, [("article", counts.select(F.col("article").alias("_article")), "_article")], salt_from="basket")
    pairs = common_baskets(frequent).where(F.col("baskets") >= least)
    for side in ("low", "high"):
        total = counts.select(F.col("article").alias(f"_{side}"), F.col("total").alias(f"{side}_total"))
        pairs = pairs.join(total, F.col(side) == F.col(f"_{side}"))
    scored = pairs.withColumn("similarity", F.col("baskets") / (F.col("low_total") + F.col("high_total") - F.col("baskets")))
    both = scored.select(F.explode(F.array(
        F.struct(F.col("low").alias("article"), F.col("high").alias("companion")),
        F.struct(F.col("high").alias("article"), F.col("low").alias("companion")))).alias("pair"), "baskets", "similarity",
    ).select("pair.*", "baskets", "similarity")
    # Spark keeps the first k of each article in every partition before it shuffles the rest.
    order = Window.partitionBy("article").orderBy(F.desc("similarity"), "companion")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "article", "rank", "companion", "baskets", "similarity")
