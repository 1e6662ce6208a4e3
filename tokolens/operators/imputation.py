"""Impute the scraper's outage month by carving its sales out of the month after it.

The outage month (``gap``) gets a row for every listing. Its category and price come from the
listing's next row, and its units are the part of the following (``donor``) month's prorated
sales that fell before the donor scrape's month began; the donor keeps the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.stats import safe_div
from tokolens.operators.series import CATEGORY, KEY, series_window

GAP_COLUMNS = [
    *KEY,
    "yearmonth",
    *CATEGORY,
    "scraper_timestamp",
    "price",
    "m_sold",
    "day_1st",
    "days_m_sold",
    "m_sold_adj",
]


def insert_gap_month(prorated: DataFrame, gap: str = DEFAULT.gap_month) -> DataFrame:
    """Add an empty ``gap`` row per listing, as a full outer join of the key list with the rows.

    The key list holds every row's (shop, item, month), repeats kept, plus one gap key per
    listing. Joining it back pairs each key entry with every row of that key, so a month with
    ``k`` rows yields ``k*k`` rows and a real gap month ``k*(k+1)``; a gap key without rows yields
    one row of NULL measures. The same multiset is built here without a join: each row is
    repeated by its key's multiplicity, and the first row of a listing without a gap row also gives
    the empty one. All of it, and the stages after it, run inside one partitioning by ``item_id``.
    """
    listing, is_gap = Window.partitionBy(*KEY), F.col("yearmonth") == gap
    copies = F.count(F.lit(1)).over(Window.partitionBy(*KEY, "yearmonth")) + F.when(is_gap, 1).otherwise(0)
    lacks_gap = (F.row_number().over(listing.orderBy("yearmonth")) == 1) & ~F.max(is_gap).over(listing)
    repeated = (
        prorated.select(*GAP_COLUMNS)
        .repartition("item_id")
        .withColumn("_copies", copies.cast("int"))
        .withColumn("_first", F.when(lacks_gap, 0).otherwise(1))
        .withColumn("_copy", F.explode(F.sequence("_first", "_copies")))
    )
    real = F.col("_copy") > 0
    month = F.when(real, F.col("yearmonth")).otherwise(F.lit(gap)).alias("yearmonth")
    return repeated.select(*KEY, month, *[F.when(real, F.col(c)).alias(c) for c in GAP_COLUMNS if c not in (*KEY, "yearmonth")])


def backfill_gap_attributes(inserted: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Give every gap-month row the next row's category and price and a fixed mid-month time."""
    # The last columns only settle ties, so that a retried task gives the same rows.
    w = series_window("shop_id", "scraper_timestamp", *CATEGORY, "price", "m_sold_adj", "m_sold")
    is_gap = F.col("yearmonth") == config.gap_month
    fixed_time = F.to_timestamp(F.lit(config.gap_timestamp))
    filled = {c: F.when(is_gap, F.lead(c).over(w)).otherwise(F.col(c)) for c in [*CATEGORY, "price"]}
    filled["scraper_timestamp"] = F.when(is_gap, fixed_time).otherwise(F.col("scraper_timestamp"))
    return inserted.select([filled.get(c, F.col(c)).alias(c) for c in GAP_COLUMNS])


IMPUTED_COLUMNS = [
    *KEY,
    *CATEGORY,
    "yearmonth",
    "price",
    "m_sold",
    "m_sold_adj",
    "m_sold_adj_final",
    "omset",
]


def impute_gap_sales(backfilled: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Final monthly units: the gap month takes its share of the donor month's sales.

    A gap row directly followed by a donor row gets ``(days_m_sold - day_1st) / days_m_sold`` of
    the donor's prorated units; every donor row keeps ``day_1st / days_m_sold`` of its own; other
    rows keep their prorated units. Each part is rounded half away from zero; zero divisors give
    NULL, and rows without final units are dropped.
    """
    # The last columns only settle ties, so that a retried task gives the same rows.
    w = series_window("shop_id", "scraper_timestamp", *CATEGORY, "price", "m_sold_adj", "m_sold")
    nxt = {c: F.lead(c).over(w) for c in ("yearmonth", "days_m_sold", "day_1st", "m_sold_adj")}
    carved = safe_div(nxt["days_m_sold"] - nxt["day_1st"], nxt["days_m_sold"]) * nxt["m_sold_adj"]
    kept = safe_div(F.col("day_1st"), F.col("days_m_sold")) * F.col("m_sold_adj")
    final = (
        F.when(
            (F.col("yearmonth") == config.gap_month) & (nxt["yearmonth"] == config.donor_month),
            F.round(carved, 0),
        )
        .when(F.col("yearmonth") == config.donor_month, F.round(kept, 0))
        .otherwise(F.round(F.col("m_sold_adj"), 0))
    )
    return (
        backfilled.withColumn("m_sold_adj_final", final)
        .filter(F.col("m_sold_adj_final").isNotNull())
        .withColumn("omset", F.col("m_sold_adj_final") * F.col("price"))
        .select(*IMPUTED_COLUMNS)
    )
