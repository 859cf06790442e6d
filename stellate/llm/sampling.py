"""Bounded samples of labelled rows, and the fold that is held out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT = 2


def held_out(id_column: Column) -> Column:
    """True for a quarter of the ids, by a checksum of their text; False for a NULL id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def sample_labelled(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a retry chooses the same.  ``weight``
    says how many rows each stands for.  The labels are few: one row for each goes to
    the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    chance = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("weight", F.try_divide(F.lit(1.0), share)).where(chance < share)
