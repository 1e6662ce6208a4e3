"""Write-once stage tables in a shared folder.

Every stage of the directory job can be stored as a Parquet table under a run folder, which cuts
the plan's lineage (later stages read the stored files) and lets a stopped run resume. A stage is
written into an attempt folder ``<root>/<stage>/attempt-<n>``; it is complete when Spark's job
commit has written ``_SUCCESS`` there. Nothing is overwritten, and only ``discard`` deletes anything:

* writing a stage that already has a complete attempt fails (``StageExistsError``), unless the
  store was opened to resume, in which case the complete attempt is read instead;
* an attempt without ``_SUCCESS`` (a write that was stopped) is ignored, and the stage is
  rebuilt into the next attempt folder.

Paths go through Hadoop's FileSystem API, so the store works on any file system Spark can write.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tokolens.session import checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ATTEMPT = re.compile(r"^attempt-(\d+)$")


class StageExistsError(RuntimeError):
    """A complete stage table already exists and the store does not resume."""


class StageStore:
    def __init__(self, spark: SparkSession, root: str, resume: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.resume = resume
        self.reused: list[str] = []
        self.written: list[str] = []

    @classmethod
    def new_run(cls, spark: SparkSession, job: str = "directory") -> StageStore:
        """A store in a fresh run folder under the session's checkpoint directory."""
        return cls(spark, f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}")

    # Hadoop file system helpers -------------------------------------------------------------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(p).getFileSystem(conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _attempts(self, stage: str) -> list[int]:
        found = map(_ATTEMPT.match, self.folders(f"{self.root}/{stage}"))
        return sorted(int(m.group(1)) for m in found if m)

    def _attempt_path(self, stage: str, n: int) -> str:
        return f"{self.root}/{stage}/attempt-{n}"

    def _write(self, df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write once; nothing runs this plan again, so its shuffle files go as soon as it is done."""
        conf = self.spark.conf
        before = conf.get(CLEANUP, "false")
        conf.set(CLEANUP, "true")
        try:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        finally:
            conf.set(CLEANUP, before)

    def folders(self, folder: str) -> list[str]:
        """Names of the folders inside ``folder``, in order; none when it does not exist."""
        if not self._exists(folder):
            return []
        found = self._fs(folder).listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in found if status.isDirectory())

    # Public API -----------------------------------------------------------------------------
    def complete_path(self, stage: str) -> str | None:
        """Folder of the stage's complete attempt, or None when no attempt completed."""
        for n in self._attempts(stage):
            p = self._attempt_path(stage, n)
            if self._exists(f"{p}/_SUCCESS"):
                return p
        return None

    def read(self, stage: str) -> DataFrame:
        p = self.complete_path(stage)
        if p is None:
            raise FileNotFoundError(f"stage {stage} has no complete table under {self.root}")
        return self.spark.read.parquet(p)

    def resumed(self, stage: str) -> DataFrame | None:
        """The complete table of an earlier run, when the store resumes and there is one."""
        done = self.complete_path(stage) if self.resume else None
        if done is None:
            return None
        self.reused.append(stage)
        return self.spark.read.parquet(done)

    def put(self, stage: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Store ``df`` as stage ``stage`` and return the stored table (or reuse a complete one)."""
        earlier = self.resumed(stage)
        if earlier is not None:
            return earlier
        done = self.complete_path(stage)
        if done is not None:
            raise StageExistsError(f"stage table {stage} already exists at {done}")
        attempts = self._attempts(stage)
        target = self._attempt_path(stage, (attempts[-1] + 1) if attempts else 0)
        self._write(df, target, partition_by)
        self.written.append(stage)
        return self.spark.read.parquet(target)

    def discard(self, *stages: str) -> None:
        """Delete stage tables that this store has written and nothing reads any more; others stay."""
        for stage in set(stages) & set(self.written):
            self._fs(self.root).delete(self._path(f"{self.root}/{stage}"), True)
            self.written.remove(stage)
