"""Stores that have stopped delivering, found while the sale stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.sources.versions import TableStore
from stellate.streaming.appended import AppendedTable

DAY = 24 * 60 * 60 * 1_000_000  # microseconds


class SilenceWatch:
    """Keeps when each store delivered, and reports its silences of more than ``days`` times 24 hours.

    Time is cut into spans of that length.  Writes of one store in one span are never that far apart, so the first
    and the last of them are all that is kept.  These do not depend on the order of the writes, on
    repeated ones or on how they are dealt to micro-batches, and a store with many writes is
    reduced before rows are shuffled.
    """

    def __init__(self, store: TableStore, days: int = 7):
        self.length = days * DAY
        self.deliveries = AppendedTable(store, f"store_deliveries_{days}", self._combined)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("store_number", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def apply(self, rows: DataFrame, epoch: int) -> None:
        """Take in one micro-batch of sale writes; a replayed one changes nothing."""
        at = F.unix_micros("received_at")
        spans = rows.select("store_number", F.floor(at / F.lit(self.length)).alias("span"), at.alias("first"), at.alias("last"))
        self.deliveries.add(self._combined(spans), "sale_feed", epoch)

    def silences(self) -> DataFrame:
        """``store_number, silent_from, silent_until`` as known now; ``silent_until`` is missing while a silence lasts.

        A silence lasts if the latest write of any store is that much later than the store's own last one.
        """
        rows = self.deliveries.rows()
        if rows is None:
            raise RuntimeError("no micro-batch has arrived")
        now = rows.agg(F.max("last").alias("now"))  # one row
        after = F.lead("first").over(Window.partitionBy("store_number").orderBy("span"))
        spans = self._combined(rows).withColumn("next", after).join(F.broadcast(now))
        return spans.where(F.coalesce("next", "now") - F.col("last") > self.length).select(
            "store_number", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"))
