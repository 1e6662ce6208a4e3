"""Price and growth outliers within category peers of the same month.

Peers are the listings of one category triple in one month (a NULL category is a value of its
own). Fences are Tukey's: ``q1 - k*IQR`` and ``q3 + k*IQR`` of exact, interpolated quartiles.
The fences are computed once per peer group by an aggregate, then joined back to the rows on a
null-safe key, so a large category never becomes one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.config import DEFAULT
from tokolens.functions.quantiles import group_quantiles, same_key
from tokolens.functions.stats import flag, safe_div
from tokolens.operators.series import CATEGORY, KEY, series_window

PEER = [*CATEGORY, "yearmonth"]

GROWTH_TIES = ("shop_id", *CATEGORY, "m_sold_adj", "m_sold", "price", "m_sold_adj_final")


def sales_growth(imputed: DataFrame) -> DataFrame:
    """Month-over-month growth of prorated units, ``m_sold_adj / previous - 1``.

    It reads the value before imputation, so an imputed gap row and the row after it have no
    growth, and nor does a row after a month with zero units.
    """
    w = series_window(*GROWTH_TIES)
    return imputed.withColumn(
        "ch_m_sold_adj", safe_div(F.col("m_sold_adj"), F.lag("m_sold_adj").over(w)) - F.lit(1)
    )


def peer_fences(growth: DataFrame, k: float = DEFAULT.fence_k) -> DataFrame:
    """Quartiles and fences of price and growth per category triple and month.

    The quartiles are exact, and no task gathers the values of a whole category-month.
    """
    out = group_quantiles(growth, PEER, ["price", "ch_m_sold_adj"], [0.25, 0.75])
    for prefix, arr in (("price", "price"), ("growth", "ch_m_sold_adj")):
        q1 = F.col(arr).getItem(0)
        q3 = F.col(arr).getItem(1)
        out = (
            out.withColumn(f"{prefix}_q1", q1)
            .withColumn(f"{prefix}_q3", q3)
            .withColumn(f"{prefix}_low", q1 - F.lit(k) * (q3 - q1))
            .withColumn(f"{prefix}_high", q3 + F.lit(k) * (q3 - q1))
        )
    return out.select(
        *PEER,
        "price_q1",
        "price_q3",
        "price_low",
        "price_high",
        "growth_q1",
        "growth_q3",
        "growth_low",
        "growth_high",
    )


def flag_outliers(growth: DataFrame, fences: DataFrame) -> DataFrame:
    """Attach each row's peer fences and the two outlier flags (NULL value or fence is no outlier)."""
    f = fences.select(*[F.col(c).alias(f"_f_{c}") for c in PEER], "price_low", "price_high", "growth_low", "growth_high")
    joined = growth.join(f, same_key(growth, f, PEER, "_f_"), "left").drop(*[f"_f_{c}" for c in PEER])
    return joined.withColumn(
        "is_outlier_price",
        flag((F.col("price") < F.col("price_low")) | (F.col("price") > F.col("price_high"))),
    ).withColumn(
        "is_outlier_m_sold",
        flag(
            (F.col("ch_m_sold_adj") < F.col("growth_low"))
            | (F.col("ch_m_sold_adj") > F.col("growth_high"))
        ),
    )


CLEAN_COLUMNS = [
    *KEY,
    *CATEGORY,
    "yearmonth",
    "price",
    "m_sold",
    "m_sold_adj",
    "m_sold_adj_final",
    "omset",
    "ch_m_sold_adj",
    "is_outlier_price",
    "is_outlier_m_sold",
]


def remove_outliers(flagged: DataFrame) -> DataFrame:
    """Keep rows that are neither a price nor a growth outlier (fences from all rows, one pass)."""
    return flagged.filter(~F.col("is_outlier_price") & ~F.col("is_outlier_m_sold")).select(*CLEAN_COLUMNS)


def peer_outlier_rows(flagged: DataFrame) -> DataFrame:
    """The rows ``remove_outliers`` drops, with the fences they were judged by."""
    return flagged.filter(F.col("is_outlier_price") | F.col("is_outlier_m_sold")).select(
        *KEY,
        *CATEGORY,
        "yearmonth",
        "price",
        "ch_m_sold_adj",
        "is_outlier_price",
        "is_outlier_m_sold",
        "price_low",
        "price_high",
        "growth_low",
        "growth_high",
    )
