"""How long listings are on sale: listings per day, and survival curves per category.

A listing (shop, item) is on sale from its first scrape to its last. Each reduces to one row first; what
follows works on counts per category and day, which stay small however many listings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.text import squeezed
from tokolens.operators.series import KEY


def listing_lives(snapshots: DataFrame) -> DataFrame:
    """Per listing: ``first_seen``, ``last_seen`` and its ``category`` for its whole life.

    The category is the top-level one of the latest scrape that shows any, in lower case with single spaces;
    of several at that time the smallest holds. NULL when no scrape shows one.
    """
    latest = F.struct((-F.unix_micros("scraper_timestamp")).alias("age"), F.col("parent_name").alias("name"))
    return snapshots.groupBy(*KEY).agg(
        F.min("scraper_timestamp").alias("first_seen"),
        F.max("scraper_timestamp").alias("last_seen"),
        squeezed(F.min(F.when(F.col("parent_name").isNotNull(), latest))["name"]).alias("category"),
    )


def live_listings_by_day(lives: DataFrame) -> DataFrame:
    """Listings on sale per category and day, with those that start and end on it.

    Starts and ends are counted per day, and their running sums give the listings on sale. Days on which
    nothing starts or ends take the number that the latest such day left on sale.
    """
    ends = F.array(
        F.struct(F.to_date("first_seen").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.to_date("last_seen").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    changes = lives.select("category", F.inline(ends)).groupBy("category", "day")
    changes = changes.agg(F.sum("started").alias("n_started"), F.sum("ended").alias("n_ended"))
    by_day = Window.partitionBy("category").orderBy("day")
    left = F.sum(F.col("n_started") - F.col("n_ended")).over(by_day)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    changes = changes.withColumns({"left": left, "until": until})
    days = changes.select("*", F.explode(F.sequence("day", "until")).alias("date"))
    changed = F.col("date") == F.col("day")
    return days.select(
        "category",
        F.col("date").alias("day"),
        F.when(changed, F.col("left") + F.col("n_ended")).otherwise(F.col("left")).alias("n_listings"),
        *[F.when(changed, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in ("n_started", "n_ended")],
    ).filter("n_listings > 0")


def listing_survival_curve(lives: DataFrame, silent_days: int = 60) -> DataFrame:
    """Share of a category's listings that stay on sale longer than a number of days.

    Listings last seen over ``silent_days`` before the latest scrape of all have ended. The others are still
    on sale: they count as at risk for the days they have been seen, but not as ended, so that young
    listings don't make lives look short. ``lives`` is read twice: store it first.
    """
    latest = lives.agg(F.max(F.unix_micros("last_seen"))).first()[0] or 0
    ended = latest - F.unix_micros("last_seen") > silent_days * 24 * 3600 * 1_000_000
    days = F.datediff("last_seen", "first_seen").cast("bigint").alias("days")
    counts = lives.groupBy("category", days).agg(F.count(F.lit(1)).alias("n"), F.count_if(ended).alias("n_ended"))
    up = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("category").orderBy(F.desc("days"))
    curve = counts.withColumn("n_at_risk", F.sum("n").over(down))
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(up)
    return curve.select("category", "days", "n_at_risk", "n_ended", survival.alias("survival")).filter("n_ended > 0")
