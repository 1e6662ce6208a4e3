"""Near-duplicate documents by SimHash fingerprints, searched with multi-index hashing.

A document's words (ASCII letters in lower case, split at ASCII white space) give overlapping
shingles; a fingerprint bit is 1 when it is set in over half of the shingles' 64-bit hashes. A
document with fewer words than a shingle is one shingle; one without words, or with a null text,
has fingerprint zero and is linked like any other.

Two fingerprints are linked when at most ``max_bits`` bits differ. Then one of their two 32-bit
halves differs in at most half as many bits, so both lie in a small Hamming ball around a common
value of that half. Every distinct fingerprint is listed under all values in its own balls, the
lists are grouped, and members of a list are linked after comparing all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tokolens.functions.skew import salted_join
from tokolens.operators.components import connected_components
from tokolens.plans.stages import StageStore

HALF_BITS = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` (as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed value it would count the absolute value's bits


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members exactly as all pairs within ``max_bits`` would, at most one each.

    A member that has been reached leaves the rest, so a dense group takes few comparisons.
    """
    links = []
    while len(members) > 1:
        reached, members = [members[0]], members[1:]
        while reached and len(members):
            one = reached.pop()
            near = _differing_bits(members, one) <= max_bits
            hits, members = members[near], members[~near]
            links.extend((int(one), int(hit)) for hit in hits)
            reached.extend(hits)
    return links


def _link_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; input is sorted by key. Holds one list at a time."""
    keys, members = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            members = np.concatenate([members, batch["fingerprint"].to_numpy()])
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(keys))
        if batch is not None:  # the last list may go on in the next batch
            starts, ends = starts[:-1], ends[:-1]
        sizes = ends - starts
        pairs = starts[sizes == 2]
        a, b = members[pairs], members[pairs + 1]
        near = _differing_bits(a, b) <= max_bits
        links = [np.stack([a[near], b[near]], axis=1)]
        for start, end in zip(starts[sizes > 2], ends[sizes > 2]):
            found = spanning_links(members[start:end], max_bits)
            links.append(np.array(found, np.int64).reshape(-1, 2))
        both = np.concatenate(links)
        yield pa.record_batch({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})
        done = ends[-1] if len(ends) else 0
        keys, members = keys[done:], members[done:]


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect the fingerprints within ``max_bits`` bits of each other."""
    radius = (max_bits // 2 + 1) // 2  # balls of both sides meet if their halves differ in twice as many bits
    flips = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(HALF_BITS), r)]
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    low = F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1)
    listed = distinct.select("fingerprint", F.explode(F.array(high, low + (1 << HALF_BITS))).alias("half"))
    around = F.explode(F.array(*[F.lit(x).cast("long") for x in flips]))
    listed = listed.select("fingerprint", "half", around.alias("flip"))
    listed = listed.select("fingerprint", F.col("half").bitwiseXOR(F.col("flip")).alias("key"))
    listed = listed.repartition("key").sortWithinPartitions("key")
    return listed.mapInArrow(lambda batches: _link_lists(batches, max_bits), "a long, b long").distinct()


def _groups_of_fingerprints(marked: DataFrame, max_bits: int, store: StageStore) -> DataFrame:
    """``component`` and its smallest ``doc_id`` for each ``fingerprint`` that several rows have or that is linked."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = store.put("distinct", distinct)
    joined = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(joined, "fingerprint", "left")
    label = F.coalesce("component", "fingerprint")
    grouped = joined.filter("component is not null or copies > 1").withColumn("component", label)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = salted_join(grouped.select("fingerprint", "component"), smallest, "component", F.col("fingerprint"))
    return store.put("components", lookup.select("fingerprint", "component", "component_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` it is linked to.

    Links carry on from document to document. A ``doc_id`` is never null; an empty table gives an
    empty result.
    """
    store = StageStore.new_run(docs.sparkSession, "simhash")
    marked = store.put("fingerprints", fingerprints(docs, shingle_words))
    lookup = _groups_of_fingerprints(marked, max_bits, store).drop("component")
    found = salted_join(marked, lookup, "fingerprint", F.col("doc_id"), how="left")
    return found.select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    Each row is judged by its own text: ``doc_id`` may be null or stand in several rows. A row with the
    smallest id of its group stays, and one without an id only if none has one. Every task first
    reduces a group's rows to one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["doc"].field("text")]
            yield pa.record_batch({"doc": batch["doc"], "fingerprint": pa.array(found, pa.int64())})

    schema = StructType([StructField("doc", docs.schema), StructField("fingerprint", LongType())])
    store = StageStore.new_run(docs.sparkSession, "simhash")
    marked = store.put("rows", docs.select(F.struct("*").alias("doc")).mapInArrow(run, schema))
    lookup = _groups_of_fingerprints(marked.select("doc.doc_id", "fingerprint"), max_bits, store).drop("component_id")
    found = salted_join(marked, lookup, "fingerprint", F.col("doc.text"), how="left")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc.text"))
    first = found.filter("component is not null").groupBy("component").agg(F.min_by("doc", order).alias("doc"))
    return found.filter("component is null").select("doc").union(first.select("doc")).select("doc.*")
