"""Exact quantiles of groups of any size, without gathering a group's values in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_key(left: DataFrame, right: DataFrame, keys: list[str], prefix: str = "") -> Column:
    """Join condition on ``keys`` in which NULL equals NULL; ``right`` has them under ``prefix``."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[prefix + k]) for k in keys])


def group_quantiles(
    rows: DataFrame, keys: list[str], columns: list[str], probabilities: list[float], *aggregates: Column, accuracy: int = 10_000
) -> DataFrame:
    """Per group, each column's interpolated quantiles as an array under the column's name.

    A sketch first brackets every wanted quantile between two values a few ranks of
    ``1 / accuracy`` apart. Values outside all brackets are then moved to the end of the one below
    (or of the lowest), which leaves the quantiles as they are, and Spark's exact percentile, which
    keeps a count per distinct value, only meets the distinct values inside. Where the brackets would be less than two ranks wide, all values
    stay as they are.

    NULL keys form groups of their own, NULL values do not count, and a group without values has
    NULLs in the array. ``aggregates`` are computed along the way. ``rows`` is read twice: store it
    first when it is costly to compute.
    """
    margin = 4 / accuracy
    ends = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-margin, margin)]
    sketches = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.percentile_approx(c, ends, accuracy).alias("ends"),
            ).alias(f"_s_{c}")
            for c in columns
        ]
    )
    joined = rows.join(sketches, same_key(rows, sketches, keys, "_k_"), "left")

    def quantiles(c: str) -> Column:
        sketch, value = F.col(f"_s_{c}"), F.col(c)
        ascending = sorted(range(len(probabilities)), key=probabilities.__getitem__)
        inside = sketch["ends"][2 * ascending[0]]
        for i in ascending:  # the highest bracket that begins at or below the value counts
            inside = F.when(value >= sketch["ends"][2 * i], F.least(value, sketch["ends"][2 * i + 1])).otherwise(inside)
        wide = sketch["n"] * (3 / accuracy) >= 2
        found = F.percentile(F.when(wide & value.isNotNull(), inside).otherwise(value), probabilities)
        return F.coalesce(found, F.array(*[F.lit(None).cast("double")] * len(probabilities)))

    arrays = [quantiles(c).alias(c) for c in columns]
    return joined.groupBy(*keys).agg(*arrays, *aggregates)
