"""Monthly units and revenue per listing from scrapes of a cumulative sales counter.

Each scrape shows a trailing 30-day count (``sold``) and a lifetime counter (``sold_historical``).
The stages below keep usable scrapes, collapse them to one row per listing-month and category,
difference the counter between observed months and prorate the difference over calendar months
by the days between scrapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.calendar import (
    day_of_month,
    days_in_month,
    days_in_prev_month,
    mean_epoch_second,
    month_key,
)
from tokolens.functions.stats import safe_div
from tokolens.operators.series import CATEGORY, KEY, ROLLUP_TIES, series_window


def repaired_counter() -> Column:
    """``sold`` when it exceeds the lifetime counter (a reset counter), else ``sold_historical``."""
    return F.when(F.col("sold") > F.col("sold_historical"), F.col("sold")).otherwise(F.col("sold_historical"))


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Tag each scrape with its UTC month and repaired counter; keep scrapes whose counter is positive.

    ``pre_sold_adj`` is ``sold`` when it exceeds the lifetime counter (a reset counter), otherwise
    ``sold_historical``; a NULL on either side falls to ``sold_historical``.
    """
    return (
        snapshots.withColumn("yearmonth", month_key("scraper_timestamp"))
        .withColumn("pre_sold_adj", repaired_counter())
        .filter(F.col("pre_sold_adj") > 0)
    )


MONTH = [*KEY, "yearmonth"]


def _with_middle_price(clean: DataFrame) -> DataFrame:
    """Add ``middle``: the price of the one or two rows in the middle of their listing-month, else NULL.

    Their mean is the exact median. Spark's ``percentile`` would build a map of counts for each listing-month,
    which takes much longer than sorting its few prices.
    """
    month = Window.partitionBy(*MONTH)
    place = F.row_number().over(month.orderBy(F.col("price").asc_nulls_last()))
    prices = F.count("price").over(month)
    return clean.withColumn("middle", F.when((2 * place).between(prices, prices + 2), F.col("price")))


def monthly_median_price(clean: DataFrame) -> DataFrame:
    """Exact (interpolated) median price per shop, listing and month, across category rows."""
    return _with_middle_price(clean).groupBy(*MONTH).agg(F.avg("middle").alias("price_agg"))


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """One row per listing, month and category triple with counters, mean scrape time and median price.

    The median is taken per listing-month over all its category rows. It is computed as a window
    over the same (shop, item, month) partitions the roll-up groups by, so both run after a single
    shuffle and no join is needed.
    """
    return (
        _with_middle_price(clean)
        .withColumn("price_agg", F.avg("middle").over(Window.partitionBy(*MONTH)))
        .groupBy(*MONTH, *CATEGORY)
        .agg(
            F.max("sold").alias("sold30_adj"),
            F.max("pre_sold_adj").alias("sold_adj"),
            mean_epoch_second("scraper_timestamp").alias("scraper_timestamp"),
            F.avg("price_agg").alias("price"),
        )
    )


def counter_to_sales(rollup: DataFrame) -> DataFrame:
    """Units sold since the previous observed month: the lifetime counter's difference.

    The first row of a series takes the trailing 30-day count. Negative differences (counter
    corrections) become 0; NULL stays NULL.
    """
    w = series_window(*ROLLUP_TIES)
    prev = F.lag("sold_adj").over(w)
    raw = F.when(F.row_number().over(w) == 1, F.col("sold30_adj")).otherwise(F.col("sold_adj") - prev)
    return rollup.withColumn("m_sold", F.when(raw < 0, F.lit(0).cast("bigint")).otherwise(raw))


def _with_intervals(rollup: DataFrame) -> DataFrame:
    w = series_window(*ROLLUP_TIES)
    d = day_of_month("scraper_timestamp")
    d_prev = F.lag(day_of_month("scraper_timestamp")).over(w)
    d_next = F.lead(day_of_month("scraper_timestamp")).over(w)
    dim = days_in_month("scraper_timestamp")
    dpm = days_in_prev_month("scraper_timestamp")
    first = F.row_number().over(w) == 1
    days_m_sold = F.when(first, F.lit(30) + d).otherwise(d + dpm - d_prev)
    return (
        rollup.withColumn("day_1st", d - 1)
        .withColumn("day_2nd", dim - d + 2)
        .withColumn("days_m_sold", days_m_sold)
        .withColumn("nextd_m_sold", F.coalesce(dim - d + 1 + d_next, F.col("days_m_sold")))
    )


def scrape_intervals(rollup: DataFrame) -> DataFrame:
    """Day counts that split a month's sales between the scrape's month and its neighbours.

    ``day_1st`` days of the month precede the scrape, ``day_2nd`` follow it (one more than the
    month's remainder); ``days_m_sold`` spans from the previous scrape and ``nextd_m_sold`` to the
    next one. The spans assume adjacent months, so they can be 0 or negative after a skipped month.
    """
    return _with_intervals(rollup).select(
        *KEY, "yearmonth", *CATEGORY, "day_1st", "day_2nd", "days_m_sold", "nextd_m_sold"
    )


PRORATE_COLUMNS = [
    *KEY,
    "yearmonth",
    *CATEGORY,
    "scraper_timestamp",
    "price",
    "m_sold",
    "day_1st",
    "day_2nd",
    "days_m_sold",
    "next_m_sold",
    "nextd_m_sold",
    "m_sold_adj",
    "omset",
]


def prorate_sales(rollup: DataFrame) -> DataFrame:
    """Units and revenue per calendar month, prorating sales between consecutive scrapes.

    ``m_sold_adj = round(day_1st * m_sold / days_m_sold + day_2nd * next_m_sold / nextd_m_sold)``
    with NULL on a zero divisor; ``omset = m_sold_adj * price``. Differencing, intervals and the
    proration share one window specification, so Spark evaluates them in one sorted pass.
    """
    w = series_window(*ROLLUP_TIES)
    sales = _with_intervals(counter_to_sales(rollup))
    next_m_sold = F.coalesce(F.lead("m_sold").over(w), F.col("m_sold"))
    m_sold_adj = F.round(
        safe_div(F.col("day_1st") * F.col("m_sold"), F.col("days_m_sold"))
        + F.col("day_2nd") * safe_div(F.col("next_m_sold"), F.col("nextd_m_sold")),
        0,
    )
    return (
        sales.withColumn("next_m_sold", next_m_sold)
        .withColumn("m_sold_adj", m_sold_adj)
        .withColumn("omset", F.col("m_sold_adj") * F.col("price"))
        .select(*PRORATE_COLUMNS)
    )
