"""Typed ingestion of the raw tables and the restartable directory build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokolens.operators import intake
from tokolens.plans.job import ALL_STAGES, DirectoryJob
from tokolens.plans.stages import StageStore
from tokolens.session import prepare
from tokolens.sources.tables import (
    LISTING_HISTORY_SCHEMA,
    SHOPS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    read_snapshots,
    read_typed,
    table_path,
)

_SCHEMAS = {
    "snapshots": SNAPSHOTS_SCHEMA,
    "listing_history": LISTING_HISTORY_SCHEMA,
    "reseller_listings": LISTING_HISTORY_SCHEMA,
    "shops": SHOPS_SCHEMA,
}


def ingest_table(spark: SparkSession, base_dir: str, name: str, store: StageStore | None = None) -> DataFrame:
    """Read table ``name`` under its declared schema (failing on a type mismatch) and write it typed.

    Rows are kept as they come: repeats stay, text is not trimmed or re-cased.
    """
    prepare(spark)
    store = store or StageStore.new_run(spark, job="ingest")
    typed = read_typed(spark, table_path(base_dir, name), _SCHEMAS[name])
    return store.put(name, typed)


def ingest_tables(spark: SparkSession, raw_dir: str, base_dir: str) -> None:
    """Check every file of the raw tables in ``raw_dir`` once, and write them typed to ``base_dir`` for all later jobs.

    Fails on a file that lacks a declared column, and on a table that ``base_dir`` already has.
    """
    prepare(spark)
    for name, schema in _SCHEMAS.items():
        read_typed(spark, table_path(raw_dir, name), schema).write.parquet(table_path(base_dir, name))


def snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "snapshots")


def listing_history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "listing_history")


def shop_profile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_table(spark, base_dir, "shops")


def resume_directory(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    """Finish a directory run in ``run_dir`` after a stop.

    Stages with a complete table are read, not recomputed; a stage whose write was interrupted is
    rebuilt into a new attempt folder beside the partial one; the rest are built and stored.
    """
    prepare(spark)
    store = StageStore(spark, run_dir, resume=True)
    return DirectoryJob.from_tables(spark, base_dir, store=store, stored=ALL_STAGES).run()


def snapshot_quarantine_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the scrapes without faults as one table and all others as another; return the second.

    Both are in a new run folder, as ``accepted`` and ``quarantined``.
    """
    store = StageStore.new_run(prepare(spark), "intake")
    checked = store.put("checked", intake.checked_scrapes(read_snapshots(spark, base_dir)))
    store.put("accepted", intake.accepted_scrapes(checked))
    return store.put("quarantined", intake.quarantined_scrapes(checked))
