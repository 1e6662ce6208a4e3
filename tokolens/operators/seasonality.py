"""Lifespan and seasonality screen of listings, and its roll-up to shops.

A listing's seasonal index for a month is its units that month over its mean monthly units in
the reporting year (over observed months only). A listing whose index varies a lot (seasonal)
or that was observed in too few months (short-lived) fails the screen. A shop is excluded only
when none of its listings passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.calendar import months_between_keys
from tokolens.functions.stats import flag, moment_variance, pass_fail_score, safe_div
from tokolens.operators.series import KEY


def in_year(df: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Rows whose ``yearmonth`` lies in the reporting year."""
    return df.filter(months_between_keys("yearmonth", config.first_month, config.last_month))


def item_seasonal_index(clean: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Monthly seasonal index per listing over the reporting year; listings that sold nothing vanish.

    Per listing-month the largest final units are taken; the listing's sum, month count and mean
    come from a window over its (at most twelve) monthly rows.
    """
    monthly = (
        in_year(clean, config)
        .groupBy(*KEY, "yearmonth")
        .agg(F.max("m_sold_adj_final").alias("m_sold_adj_final"))
    )
    item = Window.partitionBy(*KEY)
    return (
        monthly.withColumn("sum_m_sold_adj_final", F.sum("m_sold_adj_final").over(item))
        .withColumn("c_yearmonth", F.count("yearmonth").over(item))
        .withColumn("average_in_aYear", safe_div(F.col("sum_m_sold_adj_final"), F.col("c_yearmonth")))
        .withColumn("seasonal_index", safe_div(F.col("m_sold_adj_final"), F.col("average_in_aYear")))
        .filter(F.col("seasonal_index").isNotNull())
        .select(
            *KEY,
            "yearmonth",
            "m_sold_adj_final",
            "average_in_aYear",
            "sum_m_sold_adj_final",
            "c_yearmonth",
            "seasonal_index",
        )
    )


def item_seasonal_variance(index: DataFrame) -> DataFrame:
    """Annual units, mean monthly units (2 places) and population variance of the index (2 places)."""
    return index.groupBy(*KEY).agg(
        F.sum("m_sold_adj_final").alias("sum_m_sold_inYear"),
        F.round(F.avg("average_in_aYear"), 2).alias("avg_m_sold_adj_inYear"),
        F.round(moment_variance(F.col("seasonal_index")), 2).alias("variance"),
    )


def item_seasonal_profile(index: DataFrame) -> DataFrame:
    """Each monthly index row with its listing's annual statistics.

    Equal to joining ``item_seasonal_variance`` back on the listing key; computed as a window
    over the listing's monthly rows instead, which needs no second shuffle.
    """
    item = Window.partitionBy(*KEY)
    s = F.col("seasonal_index")
    return (
        index.withColumn("sum_m_sold_inYear", F.sum("m_sold_adj_final").over(item))
        .withColumn("avg_m_sold_adj_inYear", F.round(F.avg("average_in_aYear").over(item), 2))
        .withColumn(
            "variance",
            F.round(F.avg(s * s).over(item) - F.avg(s).over(item) * F.avg(s).over(item), 2),
        )
    )


def item_eligibility(profile: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Score each listing: seasonal when variance > max, short-lived when months < min; pass if neither."""
    seasonal = flag(F.col("variance") > F.lit(config.max_item_variance))
    short = F.when(F.col("c_yearmonth") >= config.min_item_months, F.lit(False)).otherwise(F.lit(True))
    both_pass = F.col("is_seasonal_item").eqNullSafe(F.lit(False)) & F.col(
        "is_count_yearmonth_not_app"
    ).eqNullSafe(F.lit(False))
    return (
        profile.select(*KEY, "variance", "c_yearmonth", "average_in_aYear")
        .distinct()
        .withColumn("is_seasonal_item", seasonal)
        .withColumn("is_count_yearmonth_not_app", short)
        .withColumn("score_seasonal_item", pass_fail_score(F.col("is_seasonal_item")))
        .withColumn("score_yearmonth", pass_fail_score(F.col("is_count_yearmonth_not_app")))
        .withColumn(
            "is_parameter_1_2_not_app",
            F.when(both_pass, F.lit(-1)).otherwise(F.lit(1)).cast("bigint"),
        )
    )


def shop_eligibility(eligibility: DataFrame) -> DataFrame:
    """Per shop: sum of listing scores, listing count and minus the number of passing listings.

    ``sum_p_1`` is NULL when no listing passes, and only then is the shop excluded. One grouped
    aggregate with a conditional sum replaces joining the passing subset back.
    """
    score = F.col("is_parameter_1_2_not_app")
    return (
        eligibility.groupBy("shop_id")
        .agg(
            F.sum(score).alias("s_p_1_pre"),
            F.count("item_id").alias("c_item"),
            F.sum(F.when(score != 1, score)).alias("sum_p_1"),
        )
        .withColumn("is_p1_p2_not_inc", F.col("sum_p_1").isNull())
    )
