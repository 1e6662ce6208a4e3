"""What the shop directory would be with other limits on seasonality and lifespan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.operators.directory import SIZE_CLASSES, size_class
from tokolens.operators.series import KEY


def directory_limit_sweep(
    sales: DataFrame, eligibility: DataFrame, variances: list[float], months: list[int], config: JobConfig = DEFAULT
) -> DataFrame:
    """Shops, listings and turnover of the directory for every combination of the two limits.

    ``sales`` are the price-clean sales under the loosest of the limits, ``eligibility`` has each listing's
    variance and number of months. All later screens judge a listing by its own rows, and a shop is in the
    directory when one of its listings is. So the stages run once, and a combination is the sum over the
    listings that meet its limits. Combinations without a shop have zeros.
    """
    limits = F.array(*[F.struct(F.lit(float(v)).alias("max_variance"), F.lit(m).cast("bigint").alias("min_months")) for v in variances for m in months])
    turnover = sales.groupBy(*KEY).agg(F.sum("omset").alias("omset"))
    # Stored listings are compressed to a few bytes each, so by the size of their files Spark would copy millions of them to every task.
    listings = turnover.join(eligibility.select(*KEY, "variance", "c_yearmonth").hint("merge"), KEY)
    seasonal = F.coalesce(F.col("variance") > F.col("max_variance"), F.lit(False))
    met = listings.select("*", F.inline(limits)).filter(~seasonal & (F.col("c_yearmonth") >= F.col("min_months")))
    shops = met.groupBy("max_variance", "min_months", "shop_id").agg(F.count(F.lit(1)).alias("num_item"), F.sum("omset").alias("annual_turnover"))
    shops = shops.withColumn("umkm", size_class(F.col("annual_turnover"), config.size_bounds))
    found = shops.groupBy("max_variance", "min_months").agg(
        F.count(F.lit(1)).alias("n_shops"),
        F.sum("num_item").alias("n_items"),
        F.sum("annual_turnover").alias("turnover"),
        *[F.count_if(F.col("umkm") == name).alias(f"n_{name}") for name in SIZE_CLASSES],
    )
    every = sales.sparkSession.range(1).select(F.inline(limits))
    return every.join(found, ["max_variance", "min_months"], "left").fillna(0)
