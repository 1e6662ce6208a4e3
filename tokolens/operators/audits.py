"""Data-quality reports on the raw scraper tables.

They explain what the cleaning stages of the directory job repair or drop: outage months,
rows delivered twice, counter resets, shops without profiles, ids shared by shops, price jumps,
title edits and late deliveries. Each is a grouped aggregate or a window over one listing's rows,
so no report gathers a whole shop or the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.calendar import (
    day_of_month,
    days_elapsed,
    days_in_month,
    days_in_prev_month,
    month_key,
    month_label,
)
from tokolens.functions.stats import safe_div
from tokolens.operators.sales import repaired_counter
from tokolens.sources.tables import SHOPS_SCHEMA, SNAPSHOTS_SCHEMA

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS_SCHEMA.fields]
PROFILE_COLUMNS = [f.name for f in SHOPS_SCHEMA.fields]


def snapshot_calendar_fields(snapshots: DataFrame) -> DataFrame:
    """Calendar fields of every scrape that the prorating rules use."""
    ts = "scraper_timestamp"
    return snapshots.select(
        "shop_id",
        "item_id",
        ts,
        month_key(ts).alias("yearmonth"),
        day_of_month(ts).alias("day_of_month"),
        days_elapsed(ts).alias("days_elapsed"),
        days_in_month(ts).alias("days_in_month"),
        days_in_prev_month(ts).alias("days_in_prev_month"),
        month_label(month_key(ts)).alias("month_label"),
    )


def scrape_coverage_by_month(snapshots: DataFrame) -> DataFrame:
    """Rows, listings, shops and usable rows per scrape month, to reveal outages."""
    tagged = snapshots.withColumn("_usable", repaired_counter() > 0)
    return (
        tagged.groupBy(month_key("scraper_timestamp").alias("yearmonth"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_distinct("shop_id").alias("n_shops"),
            F.count(F.when(F.col("_usable"), 1)).alias("n_usable"),
        )
        .withColumn("share_usable", F.col("n_usable") / F.col("n_rows"))
    )


def duplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Full rows (all columns, NULL equal to NULL) delivered more than once, with their copy count."""
    return (
        snapshots.groupBy(*SNAPSHOT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def counter_reset_events(snapshots: DataFrame) -> DataFrame:
    """Scrapes where a listing's lifetime counter went down since its previous scrape.

    Rows are repartitioned by listing once; de-duplication and the ordered window both run in
    those partitions.
    """
    rows = (
        snapshots.filter(F.col("sold_historical").isNotNull())
        .repartition("item_id")
        .dropDuplicates(SNAPSHOT_COLUMNS)
    )
    w = Window.partitionBy("item_id").orderBy("scraper_timestamp", "shop_id", "sold_historical")
    return (
        rows.withColumn("prev_value", F.lag("sold_historical").over(w))
        .filter(F.col("sold_historical") < F.col("prev_value"))
        .select(
            "shop_id",
            "item_id",
            "scraper_timestamp",
            "prev_value",
            F.col("sold_historical").alias("new_value"),
            (F.col("prev_value") - F.col("sold_historical")).alias("drop"),
        )
    )


def shops_without_profile(snapshots: DataFrame, shops: DataFrame) -> DataFrame:
    """Selling shops with no profile, with their activity; aggregated before the anti-join."""
    activity = snapshots.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("scraper_timestamp").alias("first_seen"),
        F.max("scraper_timestamp").alias("last_seen"),
    )
    return activity.join(shops.select("shop_id").distinct(), "shop_id", "left_anti")


def item_id_shared_by_shops(snapshots: DataFrame) -> DataFrame:
    """(listing id, shop) pairs of ids seen under two or more shops."""
    pairs = snapshots.groupBy("item_id", "shop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("scraper_timestamp").alias("first_seen"),
        F.max("scraper_timestamp").alias("last_seen"),
    )
    shops_per_item = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return pairs.withColumn("_n", shops_per_item).filter(F.col("_n") >= 2).drop("_n")


def listing_lifespan(snapshots: DataFrame, year: int = 2020) -> DataFrame:
    """First and last scrape, months observed (all and in ``year``) and scrapes per listing."""
    ym = month_key("scraper_timestamp")
    return snapshots.groupBy("shop_id", "item_id").agg(
        F.min("scraper_timestamp").alias("first_seen"),
        F.max("scraper_timestamp").alias("last_seen"),
        F.count_distinct(ym).alias("n_months"),
        F.count_distinct(F.when(F.year("scraper_timestamp") == year, ym)).alias("n_months_2020"),
        F.count(F.lit(1)).alias("n_scrapes"),
    )


def price_change_events(snapshots: DataFrame) -> DataFrame:
    """Every change of a listing's shown price between consecutive scrapes."""
    rows = (
        snapshots.filter(F.col("price").isNotNull())
        .repartition("shop_id", "item_id")
        .dropDuplicates(SNAPSHOT_COLUMNS)
    )
    w = Window.partitionBy("shop_id", "item_id").orderBy("scraper_timestamp", "price")
    return (
        rows.withColumn("old_price", F.lag("price").over(w))
        .filter(F.col("price") != F.col("old_price"))
        .select(
            "shop_id",
            "item_id",
            "scraper_timestamp",
            "old_price",
            F.col("price").alias("new_price"),
            (safe_div(F.col("price") - F.col("old_price"), F.col("old_price")) * 100).alias("pct_change"),
        )
    )


def listing_title_changes(history: DataFrame) -> DataFrame:
    """Each exact title a listing used, when it was first and last seen, and the listing's title count."""
    titles = history.filter(F.col("name").isNotNull()).groupBy("shop_id", "item_id", "name").agg(
        F.min("scraper_timestamp").alias("first_seen"),
        F.max("scraper_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return titles.withColumn("n_titles", F.count(F.lit(1)).over(Window.partitionBy("shop_id", "item_id")))


def late_arrival_report(snapshots: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows, rows over a day late, the largest delay and rows from past months."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("scraper_timestamp")
    past_month = F.trunc(F.to_date("scraper_timestamp"), "month") < F.trunc(F.to_date("ingested_at"), "month")
    return snapshots.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > 24 * 3600 * 1_000_000, 1)).alias("n_late"),
        F.max(delay_us / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        F.count(F.when(past_month, 1)).alias("n_past_month"),
    )


def shop_profile_conflicts(shops: DataFrame) -> DataFrame:
    """Shops with several profile rows, how many distinct versions, and whether they disagree."""
    versions = shops.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("shop_id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )
