"""Passages repeated word for word in several documents, by hashes of every stretch that can be shared.

Only stretches around a minimiser are looked at: of every 35 neighbouring runs of 16 words, the one
with the smallest hash. Any 50 shared words hold such a run whole, at the same place in both
documents. All stretches of 50 words that hold a run which occurs in several documents are sorted by
their hash; those that are equal are neighbours then, and each document is linked to the one before
it. Stretches that follow each other make up the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.skew import salted_join
from tokolens.llm.words import run_hashes, window_minima, word_hashes
from tokolens.plans.stages import StageStore

RUN = 16
STRETCH = "stretch long, doc_id long, at long"
SPAN = "doc_id long, start_word int, end_word int, other_doc_id long"
COLUMNS = ["stretch", "doc_id", "at"]


def _starts(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all the text's minimisers."""
    runs = run_hashes(words, RUN)
    at = window_minima(runs, min_words - RUN + 1)
    return at, runs[at].view(np.int64)


def suffix_keys(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_starts(word_hashes(text.as_py()), min_words)[1]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, found)))
            yield pa.record_batch({"doc_id": pa.array(ids), "key": pa.array(np.concatenate([*found, np.empty(0, np.int64)]))})

    return docs.mapInArrow(run, "doc_id long, key long")


def stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Hash and place of every stretch of ``min_words`` that holds a run of the document's ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = word_hashes(batch["text"][row].as_py())
                at, keys = _starts(words, min_words)
                at = at[np.isin(keys, batch["keys"][row].values.to_numpy())]
                hashes = run_hashes(words, min_words)
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, np.maximum(at - (min_words - RUN), 0), 1)
                np.add.at(steps, at + 1, -1)
                places = np.flatnonzero(np.cumsum(steps)[: len(hashes)])
                ids = np.full(len(places), batch["doc_id"][row].as_py(), np.int64)
                yield pa.record_batch([pa.array(hashes[places].view(np.int64)), pa.array(ids), pa.array(places)], COLUMNS)

    return docs.mapInArrow(run, STRETCH)


def _link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of shared stretches, each with the document before (or after) it that has the same one.

    Input is sorted. The first and last document of a task, whose neighbours may be elsewhere, are
    also returned as they came, with their ``stretch``.
    """
    held, last = [np.empty(0, np.int64)] * 3, None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(held, COLUMNS)]
        stretch, doc, at = held
        if not len(at):
            continue
        first = np.flatnonzero(np.concatenate([[True], (stretch[1:] != stretch[:-1]) | (doc[1:] != doc[:-1])]))
        bounds, keys, docs = np.append(first, len(at)), stretch[first], doc[first]
        follows = np.concatenate([[last is not None and last[0] == keys[0]], keys[1:] == keys[:-1]])
        shared = follows | np.append(follows[1:], False)
        other = np.where(follows, np.concatenate([[last[1] if last else 0], docs[:-1]]), np.append(docs[1:], 0))
        done = len(first) - (batch is not None)  # what follows the last one is not known yet
        member = np.repeat(np.arange(len(first)), np.diff(bounds))[: bounds[done]]
        rows = np.flatnonzero(shared[member])
        edge = np.flatnonzero(((member == 0) & (last is None)) | ((member == done - 1) & (batch is None)))
        yield pa.record_batch([
            pa.array([None] * len(rows), pa.int64()), pa.array(doc[rows]), pa.array(at[rows]), pa.array(other[member[rows]]),
        ], [*COLUMNS, "other_doc_id"])
        if len(edge):
            nothing = pa.array([None] * len(edge), pa.int64())
            yield pa.record_batch([*(pa.array(column[edge]) for column in held), nothing], [*COLUMNS, "other_doc_id"])
        if done:
            last = keys[done - 1], docs[done - 1]
        held = [column[bounds[done] :] for column in held]


def _join_stretches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Spans of stretches that follow each other and are shared with the same document; input is sorted."""
    for batch in batches:
        doc, other, at = (batch[c].to_numpy() for c in ("doc_id", "other_doc_id", "at"))
        breaks = (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (at[1:] > at[:-1] + 1)
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), breaks]))
        end = at[np.append(first[1:], len(at))[: len(first)] - 1] + min_words
        yield pa.record_batch([
            pa.array(doc[first]), pa.array(at[first].astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(other[first]),
        ], ["doc_id", "start_word", "end_word", "other_doc_id"])


def merge_spans(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a document as one, with all documents that they were linked to."""
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word", "other_doc_id")
    reach = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_word") <= reach, 0).otherwise(1)
    passages = spans.distinct().withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order))
    others = F.sort_array(F.collect_set("other_doc_id"))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), others.alias("other_doc_ids")
    ).select("doc_id", "start_word", "end_word", F.get("other_doc_ids", F.lit(0)).alias("other_doc_id"), "other_doc_ids")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` or more that also stand in another document, one row for each.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive, counted in words from 0), and in
    ``other_doc_ids`` documents that share the passage or parts of it (the smallest one also as
    ``other_doc_id``). Each document is linked to its neighbours among those with the same words, so the links
    connect all of them, and a passage of very many documents takes few links for each. Case of ASCII letters and white space do not
    count. A passage that a document itself repeats is reported at each of its places. Null, empty and
    short texts have none; an empty table gives an empty result.
    """
    store = StageStore.new_run(docs.sparkSession, "suffixes")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    keys = store.put("keys", suffix_keys(texts, min_words))
    repeated = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("key")
    wanted = salted_join(keys, repeated, "key", F.col("doc_id")).groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    found = store.put("stretches", stretches(texts.join(store.put("wanted", wanted), "doc_id"), min_words))
    schema = f"{STRETCH}, other_doc_id long"
    ordered = found.repartitionByRange("stretch", "doc_id").sortWithinPartitions(*COLUMNS)
    linked = store.put("linked", ordered.mapInArrow(_link_neighbours, schema))
    ends = linked.filter("stretch is not null").select(COLUMNS)  # two documents for each task
    ends = ends.repartition(1).sortWithinPartitions(*COLUMNS)
    places = linked.union(ends.mapInArrow(_link_neighbours, schema)).filter("stretch is null")
    places = places.select("doc_id", "other_doc_id", "at").repartition("doc_id").sortWithinPartitions("doc_id", "other_doc_id", "at")
    return merge_spans(places.mapInArrow(lambda x: _join_stretches(x, min_words), SPAN))
