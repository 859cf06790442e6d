"""Session-level helpers: recommended settings, checkpoint folder, lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the loads are designed for.  AQE re-plans joins and coalesces
# partitions from runtime statistics; skew-join splitting is a safety net on
# top of the explicit hot-key salting in ``operators.skew``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when neither is set does the session's own warehouse folder
    (``spark.sql.warehouse.dir``) receive a ``_checkpoints`` folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark)}/stellate/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable storage so that a lost executor never
    forces a recomputation that could differ (sampled range bounds, ordering).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_plan(df: DataFrame, name: str = "round") -> DataFrame:
    """Write ``df`` as a parquet table below the checkpoint root and read it
    back.

    Like ``cut_lineage`` it survives lost executors, and in addition the
    result is a plain scan: iterative jobs (one join round after another)
    would otherwise carry the constraints of every earlier round along and
    slow down each round.  Partition order is not kept, so ids are never
    derived from positions in such a table.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
