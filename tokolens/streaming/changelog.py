"""Tables that grow by batches, each counted once, without a transactional table format.

Every batch is stored in its own folder and is committed when Spark's job commit wrote
``_SUCCESS`` there. A batch that is replayed after a failure finds its committed folder and writes
nothing, and an interrupted attempt is ignored, so no row is lost or counted twice. The current
table is what ``merge`` makes of all batches; it must give the same result when it is applied to
parts first. After a number of batches their merged rows are stored as a new base, from which
later reads start. Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokolens.plans.stages import StageStore


def latest_rows(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, per key, all rows of the latest ``batch`` that wrote the key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest = F.max("batch").over(Window.partitionBy(*key))
        return rows.withColumn("_latest", latest).filter(F.col("batch") == F.col("_latest")).drop("_latest")

    return merge


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 32):
        self.merge, self.compact_every = merge, compact_every
        self.store = StageStore(spark, path, resume=True)

    def latest(self) -> int:
        """Number of the latest committed batch, -1 before the first one."""
        names = (name for name in reversed(self.store.folders(self.store.root)) if name.startswith("batch="))
        return next((int(name[6:]) for name in names if self.store.complete_path(name)), -1)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of batch ``batch_id``; a batch that is already there stays as it is."""
        self.store.put(f"batch={batch_id:012d}", rows)
        if len(self._parts()) > self.compact_every:
            self.store.put(f"base={batch_id:012d}", self.current())

    def _parts(self) -> list[str]:
        """Folders of the latest complete base and of the batches after it."""
        names = self.store.folders(self.store.root)
        bases = ((name, self.store.complete_path(name)) for name in reversed(names) if name.startswith("base="))
        base, path = next((found for found in bases if found[1]), ("base=", None))
        later = [name for name in names if name.startswith("batch=") and name[6:] > base[5:]]
        return [found for found in [path, *map(self.store.complete_path, later)] if found]

    def current(self) -> DataFrame:
        """The merged rows of all committed batches."""
        return self.merge(self.store.spark.read.parquet(*self._parts()))
