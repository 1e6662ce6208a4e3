"""Annual turnover, business size class and the shop directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.operators.seasonality import in_year

# Business size classes, smallest first: micro, small, medium; anything above (or unknown) is large.
SIZE_CLASSES = ("mikro", "kecil", "menengah", "besar")

PROFILE_COLUMNS = ["username", "name", "provinsi", "kabupaten", "kecamatan", "tipe_toko"]
DIRECTORY_COLUMNS = ["shop_id", "num_item", "annual_turnover", "umkm", *PROFILE_COLUMNS]


def size_class(turnover: Column, bounds: tuple[float, float, float] = DEFAULT.size_bounds) -> Column:
    """Size class of an annual turnover; each bound belongs to the lower class; NULL is large."""
    micro, small, medium = bounds
    return (
        F.when(turnover <= micro, F.lit(SIZE_CLASSES[0]))
        .when(turnover <= small, F.lit(SIZE_CLASSES[1]))
        .when(turnover <= medium, F.lit(SIZE_CLASSES[2]))
        .otherwise(F.lit(SIZE_CLASSES[3]))
    )


def shop_annual_turnover(sales: DataFrame) -> DataFrame:
    """Distinct listings and summed revenue per shop (not scaled up for missing months)."""
    return sales.groupBy("shop_id").agg(
        F.count_distinct("item_id").alias("num_item"),
        F.sum("omset").alias("annual_turnover"),
    )


def classify_shop_size(turnover: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    return turnover.withColumn("umkm", size_class(F.col("annual_turnover"), config.size_bounds)).select(
        "shop_id", "num_item", "annual_turnover", "umkm"
    )


def shop_directory(classified: DataFrame, shops: DataFrame) -> DataFrame:
    """Attach shop profiles; shops without one drop out and repeated profiles give repeated rows.

    The profile table grows with the number of sellers, so no broadcast is forced: adaptive
    execution broadcasts it only when its measured size is under the session threshold.
    """
    return classified.join(shops, "shop_id", "inner").select(*DIRECTORY_COLUMNS)


def unscreened_shop_turnover(prorated: DataFrame, shops: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Quick directory from prorated sales of the reporting year, without any screen."""
    turnover = shop_annual_turnover(in_year(prorated, config))
    return shop_directory(classify_shop_size(turnover, config), shops)
