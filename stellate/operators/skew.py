"""Joins that stay balanced when one key holds a large share of the rows.

Sales are strongly skewed: a walk-in customer or a flagship store can hold a
third of all rows.  A plain sort-merge join sends every row of such a key to
one task.  ``hot_keys`` finds the keys that would overload a partition;
their number is bounded by the partition count.
``lookup_join`` then joins their rows apart: the few matching rows of the key table are broadcast, so
most sales stay where they are, and only those of cold keys take the ordinary shuffle join.  Where
rows have to be shuffled anyway, because they are grouped next, hot keys are salted instead: their rows on the large
side are spread over several salt values derived from stable row attributes, and the matching row of the
key table is repeated once per salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.session import shuffle_partitions

# A key table of at most this size is broadcast instead of shuffled.
BROADCAST_BYTES = 32 << 20
# Groups of keys that are counted together when hot keys are looked for.
GROUPS_PER_PARTITION = 16
# Columns by which a join has shuffled its rows.  Rows that agree in them are in one partition.
PLACE = ["_place", "_salt"]


def size_in_bytes(df: DataFrame) -> int:
    """Bytes of a table's values: 8 for each, and the length of texts.

    For a written table without texts this reads file metadata only.
    """
    size = F.count(F.lit(1)) * F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, T.StringType):
            size = size + F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0))
    return df.agg(size).first()[0]


def hot_keys(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> dict[str, list[tuple]]:
    """Keys of each column in ``cols`` holding more than one partition's share.

    Returns ``{col: [(value, salts), ...]}`` where ``salts`` is how many
    average partitions the key fills.  A key qualifies only with more than
    ``total / partitions`` rows, so each list has fewer than ``partitions``
    entries: a proven bound.  All columns are measured together.

    Keys are counted by groups of equal hash first.  Only those of a group that is
    large enough to hold such a key are counted one by one, so few counts are shuffled
    however many keys there are.
    """
    p = partitions or shuffle_partitions(df.sparkSession)
    cols = list(cols)
    groups = GROUPS_PER_PARTITION * p
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)
    ])).alias("kv")).select("kv.c", "kv.v", F.pmod(F.xxhash64("kv.v"), F.lit(groups)).alias("g"))
    sizes = pairs.groupBy("c", "g").agg(F.count(F.lit(1)).alias("n"))
    totals = sizes.groupBy("c").agg(F.sum("n").alias("total"))
    large = sizes.join(F.broadcast(totals), "c").where(F.col("n") * F.lit(p) > F.col("total")).select("c", "g", "total").collect()
    out: dict[str, list[tuple]] = {c: [] for c in cols}
    if not large:
        return out
    total = {row["c"]: row["total"] for row in large}
    within = df.sparkSession.createDataFrame([(row["c"], row["g"]) for row in large], "c int, g long")
    counts = pairs.join(F.broadcast(within), ["c", "g"], "left_semi").where("v IS NOT NULL").groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    least = F.element_at(F.create_map(*[F.lit(x) for c, n in total.items() for x in (c, n)]), F.col("c"))
    for row in counts.where(F.col("n") * F.lit(p) > least).collect():
        out[cols[row["c"]]].append((row["v"], max(2, math.ceil(row["n"] * p / total[row["c"]]))))
    return out


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot: Sequence[tuple] = (),
    salt_from: Sequence[str] | str | None = None,
    small_bytes: int | None = None,
    also: Column | None = None,
    keep_place: bool = False,
    salted: bool = False,
) -> DataFrame:
    """Join a large table to a key table (one row per ``small_key``, unless the
    condition ``also`` tells its rows apart).

    * A key table of at most ``BROADCAST_BYTES`` (measured, not assumed)
      is broadcast: no shuffle of the large side at all.
    * Otherwise, rows with a key listed in ``hot`` are joined to the broadcast rows of these keys and not
      shuffled; everything else is an ordinary equi-join.  ``big`` is read once for each of the two.
    * With ``salted``, ``keep_place`` or ``also`` (a key may then have many rows), all rows are shuffled, and hot
      keys are salted over ``salts`` values taken from ``salt_from`` (stable columns, so retried tasks route
      rows the same way).

    ``how`` is ``inner`` or ``left``; the key column of ``small`` is dropped.
    With ``keep_place``, the columns ``PLACE`` tell by what the rows were shuffled, if they were.
    """
    if small_bytes is None:
        small_bytes = size_in_bytes(small)
    salted = salted or keep_place or also is not None
    also = F.lit(True) if also is None else also
    if small_bytes <= BROADCAST_BYTES:
        joined = big.join(F.broadcast(small), (big[big_key] == small[small_key]) & also, how)
        return joined.drop(small[small_key])
    if not hot or salt_from is None:
        joined = big.join(small, (big[big_key] == small[small_key]) & also, how)
        placed = joined.withColumns({"_place": big[big_key], "_salt": F.lit(0)}) if keep_place else joined
        return placed.drop(small[small_key])
    spark = big.sparkSession
    key_type = small.schema[small_key].dataType
    if not salted:
        values = [F.lit(v).cast(key_type) for v, _ in hot]
        is_hot = F.coalesce(F.col(big_key).isin(values), F.lit(False))
        few, hot_rows, cold_rows = small.where(F.col(small_key).isin(values)), big.where(is_hot), big.where(~is_hot)
        return hot_rows.join(F.broadcast(few), hot_rows[big_key] == few[small_key], how).drop(few[small_key]).unionByName(
            cold_rows.join(small.hint("merge"), cold_rows[big_key] == small[small_key], how).drop(small[small_key]))
    hot_df = spark.createDataFrame(
        [(v, int(s)) for v, s in hot],
        T.StructType([T.StructField("_hk", T.StringType()), T.StructField("_salts", T.IntegerType())]),
    ).select(F.col("_hk").cast(key_type).alias("_hk"), "_salts")
    b = (
        big.join(F.broadcast(hot_df), big[big_key] == hot_df["_hk"], "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*([salt_from] if isinstance(salt_from, str) else salt_from)), F.col("_salts").cast("long")).cast("int")
            ),
        )
        .drop("_hk", "_salts")
    )
    s = (
        small.join(F.broadcast(hot_df), small[small_key] == hot_df["_hk"], "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_hk", "_salts")
        .withColumnRenamed("_salt", "_salt_s")
    )
    cond = (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt_s"]) & also
    joined = b.join(s, cond, how)
    if keep_place:
        return joined.withColumn("_place", b[big_key]).drop(s[small_key]).drop("_salt_s")
    return joined.drop(s[small_key]).drop("_salt", "_salt_s")


def lookup_joins(
    big: DataFrame,
    lookups: Sequence[tuple],
    how: str = "inner",
    salt_from: Sequence[str] | str | None = None,
    partitions: int | None = None,
    keep_place: bool = False,
    salted: bool = False,
) -> DataFrame:
    """Chain ``lookup_join`` over several key tables ``(big_col, small, small_key)``,
    each with a further join condition if need be.

    Key tables are measured first; hot keys are measured (in one pass) only
    for the columns whose key table is too large to broadcast.  These come last, so
    rows that the other joins or a later filter drop are not shuffled for them.
    ``keep_place`` and ``salted`` hold for the last join.
    """
    sizes = [size_in_bytes(small) for _, small, *_ in lookups]
    shuffled = [col for (col, *_), n in zip(lookups, sizes) if n > BROADCAST_BYTES]
    hot = hot_keys(big, shuffled, partitions) if shuffled and salt_from else {}
    out = big
    order = sorted(range(len(sizes)), key=lambda i: sizes[i] > BROADCAST_BYTES)
    for i in order:
        col, small, small_key, *also = lookups[i]
        last = i == order[-1]
        out = lookup_join(
            out, small, col, small_key, how, hot.get(col, ()), salt_from, sizes[i], *also, keep_place=keep_place and last, salted=salted and last)
    return out
