"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.functions.skew import salted_join
from tokolens.plans.stages import StageStore


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two columns of non-null ids) with its component's smallest id.

    Alternates two steps until the links no longer change. First every node hands its larger
    neighbours to the smallest node it knows; then every node hands its smaller neighbours there.
    Whole groups merge at once, so a chain of n nodes takes about log n steps, whatever the order
    of its ids. Each step is stored, which cuts lineage and lets a lost task re-read its input.

    Returns ``node`` and ``component``, one row per node; links from a node to itself give a
    component of one. An empty table gives an empty result.
    """
    a, b = links.columns
    store = StageStore.new_run(links.sparkSession, "components")
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    pairs = store.put("links", pairs.distinct())
    alone = pairs.filter("node = other").select("node")
    pairs, seen, step = pairs.filter("node <> other"), None, 0
    while True:
        both = pairs.union(pairs.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.withColumn("low", F.least("node", "low"))
        up = salted_join(both.filter("other > node"), lowest, "node", F.col("other"))
        up = up.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        up = store.put(f"up-{step}", up)
        lowest = up.groupBy("node").agg(F.min("other").alias("low"))
        down = salted_join(up, lowest, "node", F.col("other"))
        moved = F.when(F.col("other") == F.col("low"), F.col("node")).otherwise(F.col("other"))
        pairs = store.put(f"down-{step}", down.select(moved.alias("node"), F.col("low").alias("other")).distinct())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            break
        seen, step = now, step + 1
    roots = pairs.select(F.col("other").alias("node")).union(alone).distinct()
    roots = roots.join(pairs.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    return pairs.select("node", F.col("other").alias("component")).union(roots)
