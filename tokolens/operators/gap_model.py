"""A learned estimate of each listing's units in the outage month, beside the carved estimate.

The carving rule splits the following month's prorated sales. This model learns from ordinary
months instead, seen as the outage month is seen: by the scrapes of the months around them only. A
listing's trailing 30-day counts and the growth of its lifetime counter between those scrapes are
not distorted by the missing month, unlike prorated sales; its category peers steady small counts.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.stats import safe_div
from tokolens.operators.series import CATEGORY, KEY
from tokolens.plans.stages import StageStore

FULL_COUNTER = 2**31 - 1  # a lifetime counter stuck at the largest 32-bit number tells nothing
FEATURES = ["log_before", "log_after", "log_between", "log_peers", "one_sided"]


def _month_number(yearmonth: Column) -> Column:
    return F.substring(yearmonth, 1, 4).cast("int") * 12 + F.substring(yearmonth, 5, 2).cast("int")


def _log(units: Column) -> Column:
    return F.log1p(F.greatest(units.cast("double"), F.lit(0.0)))


def listing_months(rollup: DataFrame, gap: str) -> DataFrame:
    """Every observed listing-month but ``gap``, and an empty ``gap`` row per listing, with its neighbours.

    ``before`` and ``after`` are the listing's nearest observed months on either side.
    """
    counter = F.when(F.col("sold_adj") < FULL_COUNTER, F.col("sold_adj"))
    observed = (
        rollup.filter(F.col("yearmonth") != gap)
        .groupBy(*KEY, "yearmonth")
        .agg(
            F.max("sold30_adj").alias("recent"),
            F.max(counter).alias("counter"),
            F.max("scraper_timestamp").alias("at"),
            F.min(F.struct(*CATEGORY)).alias("category"),
        )
        .withColumn("month", _month_number(F.col("yearmonth")))
    )
    empty = observed.select(*KEY).distinct().withColumn("yearmonth", F.lit(gap)).withColumn("month", _month_number(F.lit(gap)))
    series = Window.partitionBy(*KEY).orderBy("month")
    own = F.struct("month", "recent", "counter", "at", "category")
    rows = observed.unionByName(empty, allowMissingColumns=True)
    return rows.withColumn("before", F.lag(own).over(series)).withColumn("after", F.lead(own).over(series))


def with_features(rows: DataFrame, peers: DataFrame) -> DataFrame:
    """Add the model's features; where one neighbour is missing, the other stands in for it.

    ``peers`` has one row per category and month, few enough for every task to hold, so ``rows`` stay where they are.
    """
    days = (F.unix_seconds("after.at") - F.unix_seconds("before.at")) / 86400
    grown = F.col("after.counter") - F.col("before.counter")
    before, after = _log(F.col("before.recent")), _log(F.col("after.recent"))
    return (
        rows.withColumn("sold_between", F.when(grown >= 0, safe_div(30 * grown, days)))
        .withColumn("log_before", F.coalesce(F.when(F.col("before.recent").isNotNull(), before), after, F.lit(0.0)))
        .withColumn("log_after", F.coalesce(F.when(F.col("after.recent").isNotNull(), after), before, F.lit(0.0)))
        .withColumn("category", F.coalesce("after.category", "before.category"))
        .join(F.broadcast(peers), ["category", "month"], "left")
        .withColumn("_own", (F.col("log_before") + F.col("log_after")) / 2)
        .withColumn("log_between", F.when(F.col("sold_between").isNotNull(), _log(F.col("sold_between"))).otherwise(F.col("_own")))
        .withColumn("log_peers", F.coalesce("log_peers", "_own"))
        .withColumn("one_sided", (F.col("before").isNull() | F.col("after").isNull()).cast("double"))
    )


def gap_month_sales_model(rollup: DataFrame, prorated: DataFrame, imputed: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Learned units for every listing on sale around the outage month.

    These are the listings seen in the month before or after it, or at any time on both sides.
    ``sold_before`` and ``sold_after`` are the trailing 30-day counts of the nearest months, and
    ``sold_between`` the lifetime counter's growth from one to the other for each 30 days (NULL
    where a side is missing or the counter fell or was stuck). ``carved_units`` is NULL where the
    carving rule gives no estimate. The model is a linear regression on log units, as sales are long-tailed.
    """
    store = StageStore.new_run(rollup.sparkSession, "gap-model")  # the model reads its input several times
    months = store.put("listing_months", listing_months(rollup, config.gap_month))
    around = F.explode(F.array(F.col("month") - 1, F.col("month") + 1)).alias("month")
    peers = months.filter("recent is not null").select("category", around, _log(F.col("recent")).alias("log"))
    peers = store.put("peers", peers.groupBy("category", "month").agg(F.avg("log").alias("log_peers")))

    units = prorated.groupBy(*KEY, "yearmonth").agg(F.max("m_sold_adj").alias("units")).filter("units is not null")
    usual = months.filter("before.month = month - 1 and after.month = month + 1 and counter is not null")
    usual = usual.filter("before.counter is not null and after.counter is not null").join(units, [*KEY, "yearmonth"])
    usual = store.put("usual_months", usual.select("month", "before", "after", "units"))
    # Each month is also learnt from with one neighbour hidden, for listings that have only one.
    usual = usual.withColumn("hidden", F.explode(F.array(F.lit("none"), F.lit("before"), F.lit("after"))))
    for side in ("before", "after"):
        usual = usual.withColumn(side, F.when(F.col("hidden") != side, F.col(side)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assembler.transform(with_features(usual, peers).withColumn("label", _log(F.col("units"))))

    gap = months.filter(F.col("yearmonth") == config.gap_month)
    gap = gap.filter("before.month = month - 1 or after.month = month + 1 or (before is not null and after is not null)")
    gap = assembler.transform(with_features(gap, peers))
    if training.isEmpty():  # no month has both neighbours: the counts themselves are the estimate
        scored = gap.withColumn("prediction", F.col("log_between"))
    else:
        scored = LinearRegression(regParam=0.001).fit(training).transform(gap)
    carved = imputed.filter(F.col("yearmonth") == config.gap_month).groupBy(*KEY).agg(F.max("m_sold_adj_final").alias("carved_units"))
    return scored.join(carved, KEY, "left").select(
        *KEY,
        "yearmonth",
        F.col("before.recent").alias("sold_before"),
        F.col("after.recent").alias("sold_after"),
        "sold_between",
        F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 0).alias("predicted_units"),
        "carved_units",
    )
