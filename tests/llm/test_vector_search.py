"""Exact top-k search against brute force, with ties, repeated, odd and very long vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tokolens.llm.vector_search import top_k


def _expected(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("n,pivots,sample,annulus", [(400, 8, 50, 16), (300, 2, 3, 1000), (4, 32, 2048, 4096)])
def test_equals_brute_force(spark, n, pivots, sample, annulus):
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [rnd.gauss(c, 0.2) * (9 if i % 50 == 7 else 1) for c in centres[i % 5]]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(n // 3)]
    rows += [(5000, None), (5005, [None] * 6), (5010, [math.nan] * 6), (5015, [math.inf] * 6), (5020, [1.0, 2.0]), (5025, [])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, pivot string")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = top_k(df, F.col("vec_id") % 5 == 0, 5, pivots=pivots, sample=sample, annulus_rows=annulus).collect()
    assert {tuple(r) for r in got} == _expected(rows, 5) and len(got) == len(set(got))


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(df, F.col("vec_id") % 5 == 0).count() == 0
