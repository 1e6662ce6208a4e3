"""Approximate counts and quantiles for very large groups.

They use Spark's mergeable sketches: HyperLogLog++ for distinct counts and Greenwald-Khanna
summaries for quantiles. A sketch has a fixed size per group whatever the group's row count,
and partial sketches are merged after the shuffle, so a category or a whole directory that
holds a large share of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.calendar import month_key
from tokolens.operators.outliers import PEER
from tokolens.operators.series import CATEGORY, KEY

# Relative standard deviation of the distinct-count sketch (16384 registers per group).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Stored summaries of listings have 2**14 registers: a standard error of 0.8 %, at most 16 KB each.
SUMMARY_LOG_SIZE = 14


def approx_distinct_listings_by_category_month(snapshots: DataFrame) -> DataFrame:
    """Estimated distinct listings and shops per category triple and scrape month."""
    return snapshots.groupBy(*CATEGORY, month_key("scraper_timestamp").alias("yearmonth")).agg(
        F.approx_count_distinct("item_id", DISTINCT_RSD).alias("n_items"),
        F.approx_count_distinct("shop_id", DISTINCT_RSD).alias("n_shops"),
    )


def approx_peer_fences(growth: DataFrame, k: float = 1.5) -> DataFrame:
    """Sketched price quartiles and Tukey fences per category triple and month."""
    q = F.percentile_approx("price", [0.25, 0.75], QUANTILE_ACCURACY)
    return (
        growth.groupBy(*PEER)
        .agg(q.alias("_q"))
        .select(
            *PEER,
            F.col("_q").getItem(0).alias("price_q1"),
            F.col("_q").getItem(1).alias("price_q3"),
        )
        .withColumn("price_low", F.col("price_q1") - F.lit(k) * (F.col("price_q3") - F.col("price_q1")))
        .withColumn("price_high", F.col("price_q3") + F.lit(k) * (F.col("price_q3") - F.col("price_q1")))
    )


def approx_turnover_deciles(classified: DataFrame) -> DataFrame:
    """Sketched deciles of annual turnover across shops, with the exact number of shops."""
    probs = [d / 10 for d in range(1, 10)]
    summary = classified.agg(
        F.percentile_approx("annual_turnover", probs, QUANTILE_ACCURACY).alias("_q"),
        F.count("annual_turnover").alias("n_shops"),
    )
    return summary.select(F.posexplode("_q").alias("_pos", "turnover_at"), "n_shops").select(
        (F.col("_pos") + 1).cast("bigint").alias("decile"), "turnover_at", "n_shops"
    )


def monthly_listing_summaries(snapshots: DataFrame) -> DataFrame:
    """One sketch of the distinct listings per top-level category and month, to be stored and merged later."""
    listing = F.xxhash64(*KEY)
    return snapshots.groupBy("parent_name", month_key("scraper_timestamp").alias("yearmonth")).agg(
        F.hll_sketch_agg(listing, F.lit(SUMMARY_LOG_SIZE)).alias("listings")
    )


def distinct_listings_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct listings per category for every span of months, from monthly summaries alone.

    For each first month the summaries are merged month by month, so a span costs one merge more than the
    span before it. A month without rows of the category repeats the count up to the month before.
    """
    months = sorted(row[0] for row in summaries.select("yearmonth").distinct().collect())
    every = F.array(*map(F.lit, months)).cast("array<string>")
    month = F.col("yearmonth")
    started = summaries.select("*", F.explode(F.filter(every, lambda m: m <= month)).alias("from_month"))
    by_month = Window.partitionBy("parent_name", "from_month").orderBy("yearmonth")
    merged = started.select(
        "parent_name",
        "from_month",
        "yearmonth",
        F.lead("yearmonth").over(by_month).alias("next"),
        F.hll_sketch_estimate(F.hll_union_agg("listings").over(by_month)).alias("n_listings"),
    )
    until = F.filter(every, lambda m: (m >= month) & (F.col("next").isNull() | (m < F.col("next"))))
    return merged.select("parent_name", "from_month", F.explode(until).alias("to_month"), "n_listings")
