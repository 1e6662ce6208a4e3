"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that gives them all the same length, so the largest inner product is
the smallest distance and the triangle inequality holds. Every vector is keyed by its nearest pivot
and its distance to it; sorted by that key, the vectors fall into annuli of bounded size. A query
knows a score that its k-th best can't be below, from a small sample of the vectors. Around each
pivot it visits annuli outwards from its own distance and stops at the first whose bound shows that
nothing beyond can reach that score. Visited annuli are searched in full, so the result is exact.

Pivots and sample are a few vectors chosen by a hash of their id; they only affect speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.plans.stages import StageStore


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: floor(256 * x) for every component, without null or non-finite vectors."""
    finite = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return vectors.filter(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """The vectors as rows; missing components at the end are zero."""
    out = np.zeros((len(column), size))
    for row, vector in zip(out, column):
        own = vector.values.to_numpy()
        row[: len(own)] = own
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """From each vector (lifted to the length of the longest) to each pivot (lifted alike)."""
    lift = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    pivot_lift = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))
    return np.sqrt(np.maximum(2 * longest - 2 * (vectors @ pivots.T + lift[:, None] * pivot_lift), 0))


def _query_distances(queries: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """From each query (its extra component is zero) to each lifted pivot."""
    return np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + longest - 2 * queries @ pivots.T, 0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(ids))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_k(vectors: DataFrame, queries: Column, k: int = 5, *, pivots: int = 32, sample: int = 2048, annulus_rows: int = 4096) -> DataFrame:
    """For each row of ``vectors`` where ``queries`` holds: its ``k`` best others by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; the score is the inner product of the quantised
    vectors. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    ``vec_id``, fewer than ``k`` rows if there are fewer others. Vectors that are null or hold a null
    or non-finite component take no part; a shorter vector ends in zeros. A task holds one annulus
    and at most ``annulus_rows`` queries at a time.
    """
    spark = vectors.sparkSession
    store = StageStore.new_run(spark, "vectors")
    rows = store.put("vectors", quantised(vectors).withColumn("is_query", F.coalesce(queries, F.lit(False))))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    stats = rows.agg(F.max(squares), F.max(F.size("vector")), F.count_if("is_query")).first()
    longest, size, query_groups = stats[0] or 0.0, stats[1] or 0, -(-(stats[2] or 1) // annulus_rows)
    some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "vector").collect()
    known_ids = np.array([r.vec_id for r in some], np.int64)
    known = np.array([r.vector + [0.0] * (size - len(r.vector)) for r in some]).reshape(len(some), size)
    centres = known[:pivots]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch["vector"], size), centres, longest)
            columns = [pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1)), batch["vec_id"], batch["vector"]]
            yield pa.record_batch(columns, ["pivot", "away", "vec_id", "vector"])

    keyed = rows.mapInArrow(key, "pivot long, away double, vec_id long, vector array<double>")
    keyed = keyed.repartitionByRange("pivot", "away", "vec_id").sortWithinPartitions("pivot", "away", "vec_id")
    annulus = F.floor(F.monotonically_increasing_id() / annulus_rows)
    index = store.put("index", keyed.withColumn("annulus", annulus))
    annuli = index.groupBy("pivot", "annulus").agg(F.min("away").alias("inner"), F.max("away").alias("outer"))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], size)
            scores = own @ known.T
            scores[batch["vec_id"].to_numpy()[:, None] == known_ids] = -np.inf
            at_least = np.sort(scores, axis=1)[:, -k] if len(known) >= k else np.full(len(own), -np.inf)
            radius = np.sqrt(np.maximum((own**2).sum(axis=1) + longest - 2 * at_least, 0)) * (1 + 1e-9) + 1e-6
            away = _query_distances(own, centres, longest)
            n = len(centres)
            yield pa.record_batch({
                "query_id": pa.array(np.repeat(batch["vec_id"].to_numpy(), n)), "pivot": pa.array(np.tile(np.arange(n), len(own))),
                "nearest": pa.array((away - radius[:, None]).ravel()), "farthest": pa.array((away + radius[:, None]).ravel()),
            })

    asked = rows.filter("is_query")
    reached = asked.mapInArrow(reach, "query_id long, pivot long, nearest double, farthest double")
    visits = reached.join(annuli, "pivot").filter("nearest <= outer and farthest >= inner").select("query_id", "pivot", "annulus")
    group = F.pmod(F.xxhash64("query_id"), F.lit(query_groups)).alias("group")
    visits = visits.join(asked.select(F.col("vec_id").alias("query_id"), "vector"), "query_id").select("*", group)
    searched = store.read("index").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_groups - 1).cast("long"))))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        ids, asking = among["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        found = []
        if len(ids) and len(asking):
            rows = _matrix(among["vector"], size)
            for start in range(0, len(asking), 512):
                own = asking[start : start + 512]
                scores = _matrix(asked["vector"].slice(start, 512), size) @ rows.T
                scores[own[:, None] == ids] = -np.inf
                for query, line in zip(own, scores):
                    best = _best(ids, line, k)
                    best = best[np.isfinite(line[best])]
                    found.append(np.stack([np.full(len(best), query), ids[best], line[best].astype(np.int64)]))
        both = np.concatenate([*found, np.empty((3, 0), np.int64)], axis=1).astype(np.int64)
        return pa.table({"query_id": both[0], "vec_id": both[1], "score": both[2]})

    keys = ["pivot", "annulus", "group"]
    found = visits.groupBy(keys).cogroup(searched.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
