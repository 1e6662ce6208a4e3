"""Joins and row numbers that keep one very frequent key from landing in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, spread: Column, *, salts: int = 16, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per ``key``, with each key dealt over ``salts`` tasks.

    ``spread`` is hashed to choose a row's salt, so it should differ between rows of one key. The
    lookup is repeated once per salt, which is cheap next to moving all rows of a hot key together.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "__salt"], how).drop("__salt")


def numbered(rows: DataFrame, key: str, row_id: str, name: str, *, buckets: int = 256, bucket: Column | None = None) -> DataFrame:
    """Number the rows of each ``key`` from 0, without a window over a whole key.

    Rows are dealt into hash buckets; a bucket starts where the counts of the buckets before it
    end, and only rows of one bucket are ordered together (by ``row_id``). The order is therefore
    fixed but shuffled; a ``bucket`` that grows with ``row_id`` keeps the order of ``row_id`` throughout.
    ``rows`` is read twice: store it first when it is costly to compute.
    """
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(row_id), F.lit(buckets)).cast("int") if bucket is None else bucket)
    sizes = dealt.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "__bucket", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy(key, "__bucket").orderBy(row_id)
    return (
        dealt.join(starts, [key, "__bucket"])
        .withColumn(name, F.col("__start") + F.row_number().over(within) - 1)
        .drop("__bucket", "__start")
    )
