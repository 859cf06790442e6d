"""Mix sources to target weights, in blocks of equal length.

The texts of a source, one after another, are a stream of words that is cut into blocks.
Each source gets as many blocks as the method of Sainte-Laguë allots for its target: a
source with target ``t`` has the quotients ``t / 1``, ``t / 3``, ``t / 5`` ..., and the highest
ones get a block each, down to half a block.  In this order the blocks fill the shards of the
mix, so each shard has an integer quota of every source that is close to its share.
Only then is it chosen which blocks of the source fill its quotas.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.session import cut_plan, shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
_PRIME = (1 << 61) - 1


def targets(sources: DataFrame, total: float, passes: int) -> DataFrame:
    """Add ``target`` to a table with ``source_size`` and ``weight``.

    The targets add up to ``total``, in proportion to the weights.  None exceeds ``passes``
    times its source's size; what is above goes to the other sources by weight.
    """
    limit = F.lit(float(passes)) * F.col("source_size")
    full = limit <= F.col("weight") * F.lit(0.0)
    before = -1
    while True:  # each round fills at least one more source
        n, taken, weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        level = (total - taken) / weight if weight > 0 else 0.0
        if n == before:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level))
        before, full = n, full | (limit <= F.col("weight") * level)


def allotted(target: Column, block: int) -> Column:
    """How many of a source's quotients ``target / (2 k + 1)`` are at least half a block."""
    return F.floor(target / block + 0.5)


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = 1.5, passes: int = 2, block: int = 32, shard_blocks: int = 1 << 20, seed: int = 1,
) -> DataFrame:
    """Which words of each document the mix takes, and into which of its shards.

    ``weights`` has the columns ``source`` and ``weight``; a source that it lacks weighs nothing, and NULL
    is a source like others.  The mix has ``share`` times as many words as the documents.  A word is taken
    at most ``passes`` times.  A source's words miss its target by at most ``passes`` blocks and a half.

    Columns: the document's id, ``source``, ``size`` in words, ``source_size``, ``target`` (words of its source) and
    ``pieces``: an array of ``shard``, ``start`` and ``end``, counted in words of the document.  Documents are
    ordered by id and size within their source, so reruns agree; a NULL text is empty, and repeated rows
    are documents of their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    order = ["source", "id", "size"]
    # Written, because the sampled bounds of the partitions must not change afterwards.
    placed = cut_plan(
        docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("size"))
        .repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sizes")
    within = Window.partitionBy("part", "source")
    so_far = within.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("at", F.coalesce(F.sum("size").over(so_far), F.lit(0)))

    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    parts = parts.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"), F.sum("words").over(whole).alias("source_size"))

    sources = parts.select("_source", "source_size").distinct()
    sources = sources.join(weights, F.col("_source").eqNullSafe(weights["source"]), "left")
    sources = cut_plan(sources.select("_source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    shards = max(1, ceil(total / (block * shard_blocks)))
    sources = targets(sources, total, passes).select(
        F.col("_source").alias("_name"), "target", allotted(F.col("target"), block).alias("quota"))

    rows = (
        placed.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .join(sources, F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("at", F.col("at") + F.col("before")))
    n_blocks = F.ceil(F.col("source_size") / block)
    # A source's blocks in seeded order: a step without common divisor meets each block once.
    shift = F.pmod(F.xxhash64("source", F.lit(seed)), n_blocks)

    def turn(number: Column) -> Column:
        product = number.cast("decimal(19,0)") * (F.lit(_PRIME) % n_blocks).cast("decimal(18,0)") + shift
        return (product % n_blocks.cast("decimal(19,0)")).cast("long")

    def piece(number: Column, again: int) -> Column:
        seat = turn(number) + again * n_blocks
        shard = F.floor((seat + 0.5) * block / F.col("target") * shards)
        start, end = number * block - F.col("at"), (number + 1) * block - F.col("at")
        return F.when(seat < F.col("quota"), F.struct(
            F.least(shard, F.lit(shards - 1)).alias("shard"), F.greatest(start, F.lit(0)).alias("start"),
            F.least(end, F.col("size")).alias("end")))

    numbers = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    pieces = F.flatten(F.transform(numbers, lambda number: F.array(*[piece(number, again) for again in range(passes)])))
    return rows.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.filter(pieces, lambda p: p.isNotNull())).otherwise(F.array()).alias("pieces"))
