"""Shop revenue of a coming month, from what each listing earned in the months before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.calendar import month_key
from tokolens.operators.series import KEY


def months_before(month: str, count: int, config: JobConfig = DEFAULT) -> list[str]:
    """The latest ``count`` months before ``month``, newest first, without the outage month."""
    number, found = int(month[:4]) * 12 + int(month[4:]) - 1, []
    while len(found) < count:
        number -= 1
        key = f"{number // 12}{number % 12 + 1:02d}"
        if key != config.gap_month:
            found.append(key)
    return found


def listing_month_revenue(snapshots: DataFrame) -> DataFrame:
    """Revenue of each listing and month: its largest 30-day sales times its median price."""
    revenue = F.max("sold") * F.percentile("price", 0.5)
    return snapshots.groupBy(*KEY, month_key("scraper_timestamp").alias("yearmonth")).agg(revenue.alias("revenue"))


def shop_revenue_forecast(revenues: DataFrame, months: list[str], history: int = 4, config: JobConfig = DEFAULT) -> DataFrame:
    """Forecast of each shop's revenue for each of ``months``, and the actual revenue where it is known.

    A listing is expected to earn the median of its revenues in the last ``history`` months, times the share
    of those months (since it was first seen) in which it had any. Medians keep single wrong prices and
    counters out. A shop's forecast is the sum over its listings. It has a row for a month if it had a
    revenue in the month before. Only earlier months enter a forecast. ``revenues`` is read once for each of
    ``months``: store it first.
    """

    def forecast(month: str) -> DataFrame:
        recent = months_before(month, history, config)
        earlier = F.col("yearmonth") < month
        known = F.when(F.col("yearmonth").isin(recent), F.col("revenue"))
        listings = revenues.filter(F.col("yearmonth") <= month).groupBy(*KEY).agg(
            F.percentile(known, 0.5).alias("usual"),
            F.count(known).alias("seen"),
            F.min(F.when(earlier, F.col("yearmonth"))).alias("first"),
            F.max(F.when(F.col("yearmonth") == recent[0], F.col("revenue"))).alias("latest"),
            F.max(F.when(F.col("yearmonth") == month, F.col("revenue"))).alias("actual"),
        )
        possible = F.size(F.filter(F.array(*map(F.lit, recent)), lambda m: m >= F.col("first")))
        expected = F.when(F.col("seen") > 0, F.greatest(F.col("usual"), F.lit(0.0)) * F.col("seen") / possible)
        shops = listings.groupBy("shop_id").agg(
            F.sum(expected).alias("forecast_revenue"), F.sum("latest").alias("latest"), F.sum("actual").alias("actual_revenue")
        )
        return shops.filter("latest is not null").select("shop_id", F.lit(month).alias("yearmonth"), "forecast_revenue", "actual_revenue")

    return reduce(DataFrame.unionByName, map(forecast, months))
