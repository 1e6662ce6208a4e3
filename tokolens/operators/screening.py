"""Reuse screen of listings, the active-shop decision and the selection of active listing-months.

Sellers sometimes reuse one listing for unrelated products, renaming it and moving it across
categories. Every distinct (category triple, title) variant a listing showed in its history is
counted; a listing with many titles and many sub-categories is flagged as reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.stats import flag, pass_fail_score
from tokolens.operators.seasonality import in_year
from tokolens.operators.series import CATEGORY, KEY

VARIANT = [*CATEGORY, "name"]


def listing_variants(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct category/title variants of each cleaned listing, with distinct counts per column.

    Listings come from the cleaned sales of any year; their whole title history is read (a
    semi-join, so listings without history drop out). Counts skip NULL; text compares exactly.
    A listing's variants are gathered once, reduced to distinct ones before they are shuffled.
    """
    listings = clean.select(*KEY).distinct()
    variants = (
        history.filter(F.col("scraper_timestamp").isNotNull())
        .groupBy(*KEY)
        .agg(F.array_distinct(F.collect_set(F.struct(*VARIANT))).alias("_variants"))
        .join(listings, KEY, "left_semi")
    )
    counts = [F.size(F.array_distinct(F.array_compact(F.col("_variants")[c]))).cast("bigint").alias(f"c_{c}") for c in VARIANT]
    return variants.select(*KEY, *counts, F.inline("_variants"))


def flag_reused_listings(variants: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Reused when titles >= 4 and sub-categories >= 3 and sub-sub-categories >= 3; scores +1, else -1."""
    reused = flag(
        (F.col("c_name") >= config.reuse_min_names)
        & (F.col("c_sub_name") >= config.reuse_min_sub)
        & (F.col("c_sub_sub_name") >= config.reuse_min_sub_sub)
    )
    return variants.withColumn("is_items_not_unique", reused).withColumn(
        "score_item_ganti2", pass_fail_score(F.col("is_items_not_unique"))
    )


def shop_reuse_score(flagged: DataFrame) -> DataFrame:
    """Sum of variant scores per shop; the shop passes only when the sum is below zero."""
    return (
        flagged.groupBy("shop_id")
        .agg(F.sum("score_item_ganti2").alias("pre_score_parameter_3_shop"))
        .withColumn(
            "is_parameter_3_not_inc",
            F.when(F.col("pre_score_parameter_3_shop") < 0, F.lit(False)).otherwise(F.lit(True)),
        )
    )


def active_shops(shop_scores: DataFrame, reuse_scores: DataFrame) -> DataFrame:
    """Shops present in both shop screens, active when they pass both."""
    both = shop_scores.join(reuse_scores, "shop_id", "inner")
    active = F.col("is_p1_p2_not_inc").eqNullSafe(F.lit(False)) & F.col(
        "is_parameter_3_not_inc"
    ).eqNullSafe(F.lit(False))
    return both.select(
        "shop_id",
        "s_p_1_pre",
        "c_item",
        "sum_p_1",
        "is_p1_p2_not_inc",
        "pre_score_parameter_3_shop",
        "is_parameter_3_not_inc",
        flag(active).alias("is_active_shop"),
    )


def active_items(shops: DataFrame, eligibility: DataFrame, reused: DataFrame) -> DataFrame:
    """Listings of active shops that pass both listing screens; shops with none keep ``(shop, NULL)``.

    Written as a semi-join of passing listings to active shops plus an anti-join for shops without
    one. This equals the left join of shops to listings, but keeps the listing side streamed, so
    adaptive execution can split a shop with very many listings.
    """
    active = shops.filter(F.col("is_active_shop")).select("shop_id")
    passing = (
        eligibility.filter(F.col("is_parameter_1_2_not_app") == -1)
        .select(*KEY)
        .join(reused.filter(F.col("score_item_ganti2") == -1).select(*KEY), KEY, "left_semi")
    )
    chosen = passing.join(active, "shop_id", "left_semi").distinct()
    empty = (
        active.distinct()
        .join(chosen.select("shop_id"), "shop_id", "left_anti")
        .select("shop_id", F.lit(None).cast("bigint").alias("item_id"))
    )
    return chosen.unionByName(empty)


ITEM_MONTH_COLUMNS = [
    *KEY,
    *CATEGORY,
    "yearmonth",
    "price",
    "m_sold_adj_final",
    "omset",
]


def active_item_months(items: DataFrame, clean: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Distinct cleaned reporting-year rows of the selected listings."""
    selected = items.filter(F.col("item_id").isNotNull()).select(*KEY)
    return (
        in_year(clean, config)
        .join(selected, KEY, "left_semi")
        .select(*ITEM_MONTH_COLUMNS)
        .distinct()
    )
