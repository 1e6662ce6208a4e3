"""Shop revenue seasonality, price-stability screens and the volatility report.

Shop-level statistics are computed by grouped aggregates (with map-side partial aggregation)
and joined back to listing-month rows, never as windows over a whole shop: one official store
can hold a large share of all rows, and a window would put all of them in one task. Listing-level
statistics use windows, since a listing has at most one row per month and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.calendar import month_label, months_between_keys
from tokolens.functions.stats import flag, moment_variance, safe_div
from tokolens.operators.screening import ITEM_MONTH_COLUMNS
from tokolens.operators.series import CATEGORY, KEY


def shop_monthly_revenue(item_months: DataFrame) -> DataFrame:
    """Per shop and month: listing rows, units and revenue."""
    return item_months.groupBy("shop_id", "yearmonth").agg(
        F.count("item_id").alias("c_item_id"),
        F.sum("m_sold_adj_final").alias("sum_m_sold_monthly"),
        F.sum("omset").alias("sum_omset_monthly"),
    ).select("shop_id", "c_item_id", "yearmonth", "sum_m_sold_monthly", "sum_omset_monthly")


def shop_seasonal_index(monthly: DataFrame) -> DataFrame:
    """Each shop-month's revenue over the shop's mean over its observed months (NULL indexes kept).

    The input has one row per shop and month, so the shop window holds at most twelve rows.
    """
    shop = Window.partitionBy("shop_id")
    return (
        monthly.select("shop_id", "yearmonth", "sum_omset_monthly")
        .withColumn("sum_sum_omset_monthly", F.sum("sum_omset_monthly").over(shop))
        .withColumn("c_yearmonth", F.count("yearmonth").over(shop))
        .withColumn("average_in_aYear", safe_div(F.col("sum_sum_omset_monthly"), F.col("c_yearmonth")))
        .withColumn("seasonal_index", safe_div(F.col("sum_omset_monthly"), F.col("average_in_aYear")))
        .select(
            "shop_id",
            "yearmonth",
            "sum_omset_monthly",
            "sum_sum_omset_monthly",
            "average_in_aYear",
            "c_yearmonth",
            "seasonal_index",
        )
    )


def shop_seasonal_variance(index: DataFrame, item_months: DataFrame) -> DataFrame:
    """Population variance (2 places) of each shop's index, attached to its listing-month rows."""
    variance = index.groupBy("shop_id").agg(
        F.round(moment_variance(F.col("seasonal_index")), 2).alias("variance")
    )
    return item_months.join(variance, "shop_id", "left").select("variance", *ITEM_MONTH_COLUMNS)


PRICE_RANGE_COLUMNS = ["max_price", "min_price", "q_3", "q_2", "q_1", "perc_range"]


def item_price_range(rows: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Price extremes and quartiles per listing; drop listings whose range exceeds the maximum.

    ``perc_range = round((1 - min/max) * 100, 2)``; a zero maximum or no price gives NULL and the
    listing is dropped too.
    """
    item = Window.partitionBy(*KEY)
    q = F.percentile("price", F.array(F.lit(0.75), F.lit(0.5), F.lit(0.25))).over(item)
    out = (
        rows.withColumn("max_price", F.max("price").over(item))
        .withColumn("min_price", F.min("price").over(item))
        .withColumn("_q", q)
        .withColumn("q_3", F.col("_q").getItem(0))
        .withColumn("q_2", F.col("_q").getItem(1))
        .withColumn("q_1", F.col("_q").getItem(2))
        .drop("_q")
        .withColumn(
            "perc_range",
            F.round((F.lit(1.0) - safe_div(F.col("min_price"), F.col("max_price"))) * 100, 2),
        )
    )
    return out.filter(F.col("perc_range") <= config.max_price_range)


def stable_category_items(ranged: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Keep listings whose category levels took few distinct values over their surviving rows."""
    item = Window.partitionBy(*KEY)
    counted = ranged
    for c in CATEGORY:
        counted = counted.withColumn(f"c_{c}", F.size(F.collect_set(c).over(item)).cast("bigint"))
    kept = counted.filter(
        (F.col("c_parent_name") <= config.max_parent_names)
        & (F.col("c_sub_name") <= config.max_sub_names)
        & (F.col("c_sub_sub_name") <= config.max_sub_sub_names)
    )
    return kept.select(
        "variance",
        *ITEM_MONTH_COLUMNS,
        "perc_range",
        "c_parent_name",
        "c_sub_name",
        "c_sub_sub_name",
    )


def flag_price_anomalies(stable: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """``is_price_anom`` when the listing's price range is at or above the anomaly threshold."""
    return stable.withColumn("is_price_anom", flag(F.col("perc_range") >= config.price_anomaly_range))


VOLATILITY_COLUMNS = [
    *ITEM_MONTH_COLUMNS,
    "is_price_anom",
    "omset_bulanan",
    "avg_new",
    "seasonal_ratio_new",
    "var_omset_new",
]


def shop_revenue_volatility(flagged: DataFrame) -> DataFrame:
    """Each row with its shop-month revenue, the ratio to the shop's row-weighted mean, and its variance.

    ``avg_new`` sums the month totals over the shop's rows (each month once per row) and divides
    by the shop's distinct months; ``var_omset_new`` is the row-weighted population variance of
    the ratio (5 places). Rows are first reduced to one per shop-month with their row counts, so
    the shop-level sums and moments are taken over at most twelve weighted rows per shop and
    joined back on (shop, month).
    """
    months = flagged.groupBy("shop_id", "yearmonth").agg(
        F.sum("omset").alias("omset_bulanan"), F.count(F.lit(1)).alias("_rows")
    )
    shop = Window.partitionBy("shop_id")
    weighted = (
        months.withColumn(
            "avg_new",
            F.sum(F.col("omset_bulanan") * F.col("_rows")).over(shop) / F.count(F.lit(1)).over(shop),
        )
        .withColumn("seasonal_ratio_new", safe_div(F.col("omset_bulanan"), F.col("avg_new")))
        .withColumn("_w", F.when(F.col("seasonal_ratio_new").isNotNull(), F.col("_rows")))
    )
    r = F.col("seasonal_ratio_new")
    n = F.sum("_w").over(shop)
    mean = F.sum(r * F.col("_w")).over(shop) / n
    mean_sq = F.sum(r * r * F.col("_w")).over(shop) / n
    per_month = weighted.withColumn("var_omset_new", F.round(mean_sq - mean * mean, 5)).drop("_rows", "_w")
    return flagged.join(per_month, ["shop_id", "yearmonth"], "left").select(*VOLATILITY_COLUMNS)


PRICE_CLEAN_COLUMNS = [*ITEM_MONTH_COLUMNS, "variance", "perc_range", "year_month"]


def price_clean_sales(flagged: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Drop listings with anomalous price ranges; label reporting-year months in English."""
    in_year = months_between_keys("yearmonth", config.first_month, config.last_month)
    return (
        flagged.filter(F.col("is_price_anom").eqNullSafe(F.lit(False)))
        .withColumn("year_month", F.when(in_year, month_label("yearmonth")))
        .select(*PRICE_CLEAN_COLUMNS)
    )
