"""Market reports built on the cleaned and screened sales: categories, provinces, shop types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.functions.quantiles import group_quantiles
from tokolens.functions.stats import safe_div
from tokolens.operators.seasonality import in_year
from tokolens.operators.series import CATEGORY


def category_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Units, revenue, listings and shops per category triple and month (NULL is a group)."""
    return clean.groupBy(*CATEGORY, "yearmonth").agg(
        F.sum("m_sold_adj_final").alias("units"),
        F.sum("omset").alias("revenue"),
        F.count_distinct("shop_id", "item_id").alias("n_items"),
        F.count_distinct("shop_id").alias("n_shops"),
    )


def category_seasonal_index(clean: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Seasonal index of reporting-year units per top-level category, with its population variance."""
    monthly = in_year(clean, config).groupBy("parent_name", "yearmonth").agg(
        F.sum("m_sold_adj_final").alias("units")
    )
    cat = Window.partitionBy("parent_name")
    return (
        monthly.withColumn("mean_units", F.avg("units").over(cat))
        .withColumn("seasonal_index", safe_div(F.col("units"), F.col("mean_units")))
        .withColumn("variance", F.var_pop("seasonal_index").over(cat))
        .select("parent_name", "yearmonth", "units", "mean_units", "seasonal_index", "variance")
    )


def shop_category_mix(sales: DataFrame) -> DataFrame:
    """Share of each shop's revenue by top-level category (NULL when the shop's total is 0)."""
    by_cat = sales.groupBy("shop_id", "parent_name").agg(F.sum("omset").alias("revenue"))
    shop = Window.partitionBy("shop_id")
    return by_cat.withColumn("share", safe_div(F.col("revenue"), F.sum("revenue").over(shop))).select(
        "shop_id", "parent_name", "revenue", "share"
    )


def shop_provinces(shops: DataFrame) -> DataFrame:
    """Distinct (shop, province) pairs of the profiles."""
    return shops.select("shop_id", "provinsi").distinct()


def province_category_revenue(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue, units and shops per province and top-level category; a row counts once per province of its shop."""
    return (
        sales.join(shop_provinces(shops), "shop_id", "inner")
        .groupBy("provinsi", "parent_name")
        .agg(
            F.sum("omset").alias("revenue"),
            F.sum("m_sold_adj_final").alias("units"),
            F.count_distinct("shop_id").alias("n_shops"),
        )
    )


def province_monthly_revenue(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue and listings per province and month, with the month's English label."""
    return (
        sales.join(shop_provinces(shops), "shop_id", "inner")
        .groupBy("provinsi", "yearmonth")
        .agg(
            F.max("year_month").alias("year_month"),
            F.sum("omset").alias("revenue"),
            F.count_distinct("shop_id", "item_id").alias("n_items"),
        )
    )


def province_size_class_counts(directory: DataFrame) -> DataFrame:
    """Shops and turnover per province and size class; a shop counts once per province."""
    return (
        directory.select("provinsi", "umkm", "shop_id", "annual_turnover")
        .distinct()
        .groupBy("provinsi", "umkm")
        .agg(F.count_distinct("shop_id").alias("n_shops"), F.sum("annual_turnover").alias("turnover"))
    )


def shop_type_size_summary(directory: DataFrame) -> DataFrame:
    """Shops and median turnover per shop type and size class."""
    shops = directory.select("shop_id", "tipe_toko", "umkm", "annual_turnover").distinct()
    found = group_quantiles(shops, ["tipe_toko", "umkm"], ["annual_turnover"], [0.5], F.count_distinct("shop_id").alias("n_shops"))
    return found.select("tipe_toko", "umkm", "n_shops", F.col("annual_turnover")[0].alias("median_turnover"))


def top_shops_by_province(directory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest shops by turnover per province (NULL last, ties by shop id).

    Ranked in two steps so that a province holding a large share of shops is not one window
    task: first within (province, hash bucket of the shop), keeping each bucket's top ``k``, then
    over the at most ``k`` survivors of each bucket.
    """
    order = [F.col("annual_turnover").desc_nulls_last(), F.col("shop_id").asc()]
    shops = (
        directory.select("provinsi", "shop_id", "annual_turnover", "umkm")
        .dropDuplicates(["provinsi", "shop_id"])
        .withColumn("_bucket", F.pmod(F.xxhash64("shop_id"), F.lit(64)))
    )
    local = Window.partitionBy("provinsi", "_bucket").orderBy(*order)
    survivors = shops.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    province = Window.partitionBy("provinsi").orderBy(*order)
    return (
        survivors.withColumn("rank_in_province", F.row_number().over(province).cast("bigint"))
        .filter(F.col("rank_in_province") <= k)
        .select("provinsi", "rank_in_province", "shop_id", "annual_turnover", "umkm")
    )


def market_totals(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Units, revenue, listings and shops by province, category level and month, with all subtotals.

    ``all_provinces``, ``category_levels`` and ``all_months`` tell what a row sums over; the columns summed
    over are NULL, as a missing province or category may be too. A sale counts once in each province of its
    shop, and once where provinces are summed over. Shops without a profile drop out.

    Totals are taken per listing first, then per shop, then over shops, so that listings and shops are counted
    as rows and need no distinct counts, and no total gathers its rows in one task.
    """
    provinces = shop_provinces(shops)
    everywhere = sales.join(provinces, "shop_id", "left_semi").withColumns(
        {"all_provinces": F.lit(True), "provinsi": F.lit(None).cast("string")}
    )
    each = sales.join(provinces, "shop_id").withColumn("all_provinces", F.lit(False))
    place, figures = ["all_provinces", "provinsi"], {"m_sold_adj_final": "units", "omset": "revenue"}
    columns = [*place, *CATEGORY, "yearmonth", "shop_id", "item_id", *figures]
    rows = each.select(columns).unionByName(everywhere.select(columns))
    by_listing = rows.repartition("shop_id", "item_id").groupBy(*place, *CATEGORY, "yearmonth", "shop_id", "item_id")
    by_listing = by_listing.agg(*[F.sum(c).alias(name) for c, name in figures.items()])

    # Every kind of total is first taken where the listing's rows already are; only shop totals move on.
    kinds = by_listing.withColumn("category_levels", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(3).cast("bigint"))))
    kinds = kinds.withColumn("all_months", F.explode(F.array(F.lit(False), F.lit(True))))
    kept = {c: F.when(F.col("category_levels") > level, F.col(c)) for level, c in enumerate(CATEGORY)}
    kinds = kinds.withColumns({**kept, "yearmonth": F.when(~F.col("all_months"), F.col("yearmonth"))})
    sums = [F.sum(name).alias(name) for name in figures.values()]
    key = [*place, "category_levels", *CATEGORY, "all_months", "yearmonth"]
    totals = kinds.groupBy(*key, "shop_id", "item_id").agg(*sums)
    by_shop = totals.groupBy(*key, "shop_id").agg(*sums, F.count(F.lit(1)).alias("n_items"))
    return by_shop.groupBy(*key).agg(*sums, F.sum("n_items").alias("n_items"), F.count(F.lit(1)).alias("n_shops"))
