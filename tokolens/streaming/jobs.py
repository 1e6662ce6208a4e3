"""Streaming jobs over scrapes that arrive as files in a folder.

Each micro-batch is reduced to small rows that can be merged in any order (counts, first and last
times, latest scrapes) and added to a ``BatchTable``. No state is kept that a watermark would have to
end, so a scrape counts however late it is, and one dated in the future does no harm. A stopped job
restarted on the same folders continues where it stopped and counts no scrape twice. The jobs
process the files present and stop, which is how a scheduler drives them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokolens.plans.upsert import RollupTable
from tokolens.session import prepare
from tokolens.sources.tables import SNAPSHOTS_SCHEMA
from tokolens.streaming.changelog import BatchTable


def run_available(
    spark: SparkSession, source_dir: str, checkpoint: str, apply: Callable[[DataFrame, int], None], files_per_batch: int | None = None
) -> None:
    """Call ``apply`` with each new micro-batch of the scrapes in ``source_dir`` and its number."""
    reader = prepare(spark).readStream.schema(SNAPSHOTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(apply).start().awaitTermination()


def _merged(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None,
) -> DataFrame:
    """Add what ``reduce`` makes of each new micro-batch to the job's table; return the table."""
    table = BatchTable(spark, f"{state_dir}/table", merge)
    run_available(spark, source_dir, f"{state_dir}/checkpoint", lambda rows, n: table.write_batch(reduce(rows), n), files_per_batch)
    return table.current()


def monthly_rollup_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the monthly listing roll-up current as scrapes stream in; return the table afterwards."""
    table = RollupTable(spark, f"{state_dir}/table")
    run_available(spark, source_dir, f"{state_dir}/checkpoint", table.apply_batch, files_per_batch)
    return table.current()


def latest_listing_state_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per listing id, the scrape with the greatest scrape time (then ingestion time).

    Scrapes that tie on both are ordered by their remaining columns.
    """
    columns = SNAPSHOTS_SCHEMA.names
    order = sorted(columns, key=lambda c: (c != "scraper_timestamp", c != "ingested_at"))

    def latest(rows: DataFrame) -> DataFrame:
        found = rows.groupBy(F.col("item_id").alias("_item")).agg(F.max(F.struct(*order)).alias("_s"))
        return found.select(*[F.col(f"_s.{c}").alias(c) for c in columns])

    return _merged(spark, source_dir, state_dir, latest, latest, files_per_batch)


def hourly_scrape_volume_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows, distinct listings and distinct shops per UTC scrape hour, counted as scrapes stream in.

    Distinct counts cannot be added up, so the table has a row count per hour, listing and shop.
    """

    def counts(rows: DataFrame) -> DataFrame:
        hour = F.window("scraper_timestamp", "1 hour")["start"].alias("window_start")
        return rows.groupBy(hour, "item_id", "shop_id").agg(F.count("*").alias("n"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "item_id", "shop_id").agg(F.sum("n").alias("n"))

    return (
        _merged(spark, source_dir, state_dir, counts, merge, files_per_batch)
        .groupBy("window_start")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_distinct("shop_id").alias("n_shops"),
        )
    )


def crawl_sessions_stream(
    spark: SparkSession, source_dir: str, state_dir: str, gap_minutes: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Sessions of each shop's scrapes: a pause of more than ``gap_minutes`` starts a new one.

    A session ends ``gap_minutes`` after its last scrape. Scrapes of a shop within one time slot as
    long as the gap are always in the same session, so the table has one row per slot and listing,
    and only slots are put in order, of which a shop has few however often it is scraped.
    """
    slot = ["shop_id", "slot"]

    def pieces(rows: DataFrame) -> DataFrame:
        start = F.window("scraper_timestamp", f"{gap_minutes} minutes")["start"].alias("slot")
        time = F.col("scraper_timestamp")
        return rows.groupBy("shop_id", start, "item_id").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("n"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*slot, "item_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))

    found = _merged(spark, source_dir, state_dir, pieces, merge, files_per_batch)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    by_time = Window.partitionBy("shop_id").orderBy("slot")
    slots = found.groupBy(*slot).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.coalesce(F.col("first") > F.lag("last").over(by_time) + gap, F.lit(True))
    slots = slots.withColumn("begin", F.when(begins, F.col("first")))
    slots = slots.select(*slot, F.last("begin", ignorenulls=True).over(by_time).alias("session_start"))
    return (
        found.join(slots, slot)
        .groupBy("shop_id", "session_start")
        .agg((F.max("last") + gap).alias("session_end"), F.sum("n").alias("n_rows"), F.count_distinct("item_id").alias("n_items"))
    )
