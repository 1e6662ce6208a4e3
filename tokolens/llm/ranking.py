"""Ranked lexical search: the best documents for each item, by the terms they share.

A matched term adds its weight (rare terms weigh more) times an impact that grows with its count in the
document and shrinks with the document's length. For each item, documents are grouped by the set of its
terms that they hold, a bit mask. A mask gives an upper bound for the scores of all its documents.
Masks are looked at from the highest bound down, until the best documents found so far beat the
next bound; most documents only share frequent words with an item, and are never scored.

Texts are read once for all items. What is stored of them are the counts of the items' terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.llm.terms import terms
from tokolens.plans.stages import StageStore

NO_ID = 2**63 - 1  # stands for a missing doc_id, which comes last among equal scores
Item = tuple[int | None, np.ndarray, np.ndarray]  # its id, its terms' numbers and their weights


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and which of ``numbers`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                found = terms(text.as_py())
                if found:
                    counts = Counter(map(numbers.get, found))
                    counts.pop(None, None)
                    rows.append((doc_id, len(found), list(counts), list(counts.values())))
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(TYPES.values())]
            yield pa.record_batch(columns, list(TYPES))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


TYPES = {"doc_id": pa.int64(), "n_terms": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}


class Postings:
    """The documents of a batch by term: which ones hold it, and its impact in each."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_all_terms: int):
        self.doc_ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        held = np.diff(batch["terms"].offsets.to_numpy())
        numbers, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
        length = np.array([75 + 25 * n * n_docs // n_all_terms for n in batch["n_terms"].to_pylist()], np.int64)
        docs = np.repeat(np.arange(batch.num_rows), held)
        order = np.argsort(numbers, kind="stable")
        self.terms, self.docs = numbers[order], docs[order]
        self.impacts = (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))[order]

    def of(self, numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Documents (ascending) and impacts for each of the terms."""
        bounds = zip(np.searchsorted(self.terms, numbers), np.searchsorted(self.terms, numbers, "right"))
        return [(self.docs[a:b], self.impacts[a:b]) for a, b in bounds]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(postings: Postings, numbers: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best documents among ``best`` and those of ``postings``."""
    found = [(docs, impacts, weight) for (docs, impacts), weight in zip(postings.of(numbers), weights) if len(docs)]
    if not found:
        return best
    masks = np.zeros((len(postings.doc_ids), -(-len(found) // 64)), np.uint64)
    for bit, (docs, _, _) in enumerate(found):
        masks[docs, bit // 64] |= np.uint64(1 << bit % 64)
    matched = np.flatnonzero(masks.any(axis=1))
    rows = masks[matched]
    keys = rows[:, 0] if rows.shape[1] == 1 else np.ascontiguousarray(rows).view(f"V{8 * rows.shape[1]}")[:, 0]
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    bounds = np.zeros(len(first), np.int64)
    for bit, (_, impacts, weight) in enumerate(found):
        has = rows[first, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        bounds += has.astype(np.int64) * (weight * impacts.max())

    bound = bounds[group]  # of each matched document
    order = np.argsort(-bound, kind="stable")
    start, step = 0, 4 * k
    while start < len(order):
        floor = best[0][k - 1] if len(best[0]) == k else 1
        end = min(start + step, int(np.searchsorted(-bound[order], -floor, "right")))
        if end <= start:
            break  # no mask that is left can reach the k-th best score
        chosen = np.sort(matched[order[start:end]])
        scores = np.zeros(len(chosen), np.int64)
        for docs, impacts, weight in found:
            at = np.minimum(np.searchsorted(docs, chosen), len(docs) - 1)
            scores += np.where(docs[at] == chosen, weight * impacts[at], 0)
        good = scores > 0
        best = _best(np.concatenate([best[0], scores[good]]), np.concatenate([best[1], postings.doc_ids[chosen[good]]]), k)
        start, step = end, step * 4
    return best


def _item_terms(items: DataFrame, part: int, parts: int) -> dict[int | None, Counter]:
    """Each item's terms with repeats, for one part of the items."""
    found: dict[int | None, Counter] = {}
    own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
    for row in own.toLocalIterator():
        found.setdefault(row.item_id, Counter()).update(terms(bytes(row.text)))
    return found


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, *, item_bytes: int = 1 << 24) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    Ranks start at 1; equal scores go by ``doc_id``. With N documents that have a term, L terms in them all,
    and df documents that hold a term, the term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; a count tf in
    a document of n terms has the impact ``10^9 tf div (1000 tf + 12 (75 + 25 n N div L))``.

    A null text has no terms. Rows of ``items`` with one ``item_id`` are one item with the terms of all their
    different texts; items without a match have no rows. Rows of ``docs`` are documents each, whatever their
    ``doc_id``; a missing one comes last among equal scores. Items are searched for in parts of about
    ``item_bytes`` of text, each with its own pass over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), F.encode("text", "UTF-8").alias("text")).filter("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes
    store = StageStore.new_run(docs.sparkSession, "ranking")
    found = [_search_part(docs, _item_terms(items, part, parts), k, store, f"counts-{part}") for part in range(parts)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score")


def _search_part(docs: DataFrame, items: dict[int | None, Counter], k: int, store: StageStore, name: str) -> DataFrame:
    """The best documents of every task for each of the items."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    counted = store.put(name, count_terms(docs, numbers))
    n_docs, n_all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect())
    weights = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for i, df in held.items()}
    queries: list[Item] = []
    for item_id, counts in items.items():
        own = [(numbers[term], n * weights[numbers[term]]) for term, n in counts.items() if weights.get(numbers[term])]
        queries.append((item_id, *np.array(own, np.int64).reshape(-1, 2).T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            postings = Postings(batch, n_docs, n_all_terms)
            best = [search(postings, *query[1:], so_far, k) for query, so_far in zip(queries, best)]
        for (item_id, _, _), (scores, ids) in zip(queries, best):
            owner = pa.array([item_id] * len(ids), pa.int64())
            yield pa.record_batch([owner, pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")
