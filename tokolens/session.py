"""Session settings the jobs rely on, and the shared folder for stage tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings: calendar fields are defined in UTC; adaptive execution re-plans joins from
# runtime sizes (broadcast only when the measured side is small) and splits skewed join partitions.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Rows of listings are compressed well when they are shuffled: a task that read 60 MB of them held 1.2 GB to sort them.
# With this much for each task, larger tables mean more tasks, not larger ones.
TASK_INPUT = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to the session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(TASK_INPUT[0], None) is None:  # a size that the session was given stays
        spark.conf.set(*TASK_INPUT)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where stage tables and stream state are kept."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stage tables and stream checkpoints need a shared folder"
        )
    return found
