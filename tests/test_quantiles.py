"""Exact quantiles per group equal Spark's own percentile, whatever the sketch brackets."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tokolens.functions.quantiles import group_quantiles


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_equal_to_percentile(spark, accuracy):
    draw = random.Random(3)
    rows = [("wide", "x", draw.lognormvariate(0, 3), draw.random()) for _ in range(5000)]
    rows += [(None, "x", float(draw.choice([1, 1, 1, 2, 7])), None) for _ in range(3000)]  # ties, and no second value
    rows += [("small", None, float(n), -float(n)) for n in range(7)] + [("one", "y", 5.0, None), ("none", "y", None, None)]
    table = spark.createDataFrame(rows, "a string, b string, v double, w double")
    wanted = [0.0, 0.25, 0.5, 0.75, 1.0]
    found = group_quantiles(table, ["a", "b"], ["v", "w"], wanted, F.count("*").alias("n"), accuracy=accuracy)
    plain = table.groupBy("a", "b").agg(
        *[F.array(*[F.percentile(c, p) for p in wanted]).alias(c) for c in ("v", "w")], F.count("*").alias("n")
    )
    flat = ["a", "b", "n", *[F.col(c)[i].alias(f"{c}{i}") for c in ("v", "w") for i in range(len(wanted))]]
    assert_same_rows(found.select(flat).toPandas(), plain.select(flat).toPandas())
