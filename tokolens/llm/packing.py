"""Pack tokenised documents into as few fixed-size sequences as possible, by linear grouping.

A document longer than a sequence is cut into full pieces and a rest; nothing else is cut. Lengths
are whole numbers up to the capacity, so the plan needs only how many pieces have each length:

1. Large lengths are sorted and cut into groups of equal cardinality, each rounded to its mean.
   (Rounded up, as theory has it, sequences stay emptier than with plain best fit.)
2. With those few sizes, all configurations are chosen together, so that they need the least sequences.
3. The actual pieces take the places of configurations with three or more, but for the smallest place.
4. All other pieces, longest first, go where the least room is left that holds them.

Steps 3 and 4 are also tried with only the configurations of four or five and more; the tightest plan counts.

Pieces of one length are interchangeable, so the plan is a short list of runs ("pieces 0 to 899 of
length 700 go to sequences 40 to 939 at offset 1310"), whatever the corpus size. Spark numbers the
pieces of each length and looks up their runs.

Where the documents' order matters, pieces of one length are numbered in that order, so early documents
share sequences, and the sequences are numbered by their first document. It takes no more of them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.functions.skew import numbered
from tokolens.plans.stages import StageStore

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOGETHER = 16  # places that differ only in their last 16 bits are put in order together


class Run(NamedTuple):
    """Pieces ``first`` to ``first + count`` of a length, ``each`` per sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int
    each: int = 1


class Bins(NamedTuple):
    """Sequences with the same contents by length."""

    sequence: int
    count: int
    used: int


class _Supply:
    """Pieces of a few neighbouring lengths, handed out in runs of one length."""

    def __init__(self, parts: list[list[int]]):
        self.parts = parts  # [length, next number, how many], longest first
        self.size = int(sum(length * n for length, _, n in parts) / self.left())

    def left(self) -> int:
        return sum(n for _, _, n in self.parts)

    def take(self, count: int) -> Iterator[tuple[int, int, int]]:
        while count:
            part = self.parts[0]
            n = min(count, part[2])
            yield part[0], part[1], n
            part[1], part[2], count = part[1] + n, part[2] - n, count - n
            if not part[2]:
                self.parts.pop(0)


def _equal_groups(counts: Mapping[int, int], groups: int) -> list[_Supply]:
    """Groups of equal cardinality, longest first; those of one size are joined."""
    size = max(1, -(-sum(counts.values()) // groups))
    found, room = [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not room:
                found.append([])
                room = size
            n = min(left, room)
            found[-1].append([length, first, n])
            first, left, room = first + n, left - n, room - n
    by_size: dict[int, list[list[int]]] = {}
    for parts in found:
        by_size.setdefault(_Supply(parts).size, []).extend(parts)
    return [_Supply(parts) for parts in by_size.values()]


def _most_valuable(sizes: list[int], values: np.ndarray, room: int) -> np.ndarray:
    """How often to take each size so that they fit ``room`` and their values add up to the most."""
    worth, by = np.zeros(room + 1), np.full(room + 1, -1)
    for i in np.flatnonzero(values > 0):
        for _ in range(room // sizes[i]):
            other = worth[: -sizes[i]] + values[i]
            better = other > worth[sizes[i] :] + 1e-12
            if not better.any():
                break
            worth[sizes[i] :][better] = other[better]
            by[sizes[i] :][better] = i
    times, at = np.zeros(len(sizes)), int(worth.argmax())
    while by[at] >= 0:
        times[by[at]] += 1
        at -= sizes[by[at]]
    return times


def configurations(sizes: list[int], wanted: list[int], capacity: int, steps: int = 3000) -> list[tuple[np.ndarray, int]]:
    """How often each size stands in a sequence, and for how many whole sequences.

    All configurations are chosen together, as the linear programme of least sequences: each size
    has a price, and a configuration worth more than one sequence replaces one in use, until there is
    none. Ending after ``steps`` only makes the plan less tight. Rounding down leaves some pieces over.
    """
    used = np.diag([capacity // size for size in sizes]).astype(float)
    inverse, often = np.linalg.inv(used), np.array(wanted) / np.diag(used)
    for step in range(1, steps + 1):
        prices = inverse.sum(axis=0)
        new = _most_valuable(sizes, prices, capacity)
        if prices @ new < 1 + 1e-6:
            break
        change = inverse @ new
        rates = np.divide(often, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        out = int(rates.argmin())
        used[:, out] = new
        if step % 50:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:  # rounding errors add up
            inverse = np.linalg.inv(used)
        often = np.maximum(inverse @ wanted, 0)
    return [(used[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(often) if n + 1e-6 >= 1]


def plan_packing(counts: Mapping[int, int], capacity: int, groups: int = 64) -> list[Run]:
    """Where the pieces of each length go. ``counts`` has the number of pieces by length."""
    large = {n: c for n, c in counts.items() if n > capacity // 8 and c}
    sizes = _equal_groups(large, groups)
    chosen = configurations([s.size for s in sizes], [s.left() for s in sizes], capacity) if sizes else []
    small = [(n, 0, c) for n, c in counts.items() if n not in large]
    plans = [_place(chosen, least, _equal_groups(large, groups), small, capacity) for least in (3, 4, 5)]
    return min(plans, key=lambda plan: plan[1])[0]


def _place(
    chosen: list[tuple[np.ndarray, int]], least: int, supplies: list[_Supply], small: list[tuple[int, int, int]], capacity: int
) -> tuple[list[Run], int]:
    """Runs and number of sequences, when configurations of ``least`` pieces or more are used and all else is best-fitted."""
    runs: list[Run] = []
    by_room: dict[int, list[Bins]] = {}
    sequences = 0
    for configuration, times in chosen:
        if configuration.sum() < least:
            continue
        bins = [Bins(sequences, times, 0)]
        sequences += times
        places = np.repeat(np.arange(len(supplies)), configuration)
        for i in places[:-1]:  # the smallest place is filled by actual length, below
            bins.reverse()
            filled = []
            for length, first, count in supplies[i].take(times):
                while count:
                    own = bins.pop()
                    n = min(count, own.count)
                    runs.append(Run(length, first, n, own.sequence, own.used))
                    filled.append(Bins(own.sequence, n, own.used + length))
                    if own.count > n:
                        bins.append(Bins(own.sequence + n, own.count - n, own.used))
                    first, count = first + n, count - n
            bins = filled
        for own in bins:
            by_room.setdefault(capacity - own.used, []).append(own)
    rooms = sorted(by_room)
    rest = [tuple(part) for s in supplies for part in s.parts] + small
    for length, first, left in sorted(rest, reverse=True):
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # no room anywhere: open as many sequences as these pieces need
                count = -(-left // (capacity // length))
                own = Bins(sequences, count, 0)
                sequences += count
            else:
                own = by_room[rooms[at]].pop()
                if not by_room[rooms[at]]:
                    del by_room[rooms.pop(at)]
            each = min((capacity - own.used) // length, left)
            n = min(own.count, left // each)
            runs.append(Run(length, first, n * each, own.sequence, own.used, each))
            for bins in (Bins(own.sequence, n, own.used + each * length), Bins(own.sequence + n, own.count - n, own.used)):
                if bins.count and (room := capacity - bins.used):
                    if room not in by_room:
                        insort(rooms, room)
                    by_room.setdefault(room, []).append(bins)
            first, left = first + n * each, left - n * each
    return runs, sequences


class _WordTokens:
    """Token ids of texts, as little-endian bytes, with a bounded memory of the words seen.

    White space never ends up in a token of this kind of vocabulary, so a text's ids are those of
    its words in turn, and common words are encoded once. New words are encoded together, with a
    control character between them whose id shows where the next word begins.
    """

    MARK = "\x01"

    def __init__(self, vocabulary: str, memory: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.memory, self.known = Tokenizer.from_str(vocabulary), memory, {"": b""}
        [self.mark] = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids

    def _learn(self, words: list[str], at_once: int = 500) -> None:
        lists = [words[i : i + at_once] for i in range(0, len(words), at_once)]
        joined = [f" {self.MARK} ".join([*some, ""]) for some in lists]
        for some, found in zip(lists, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), (np.flatnonzero(ids == self.mark) * 4).tolist()
            for word, start, end in zip(some, [0, *(e + 4 for e in ends)], ends):
                self.known[word] = data[start:end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*words).difference(self.known)  # looks up the new words; "-" would walk through all known ones
        if len(self.known) + len(new) > self.memory:
            self.known = {"": b""}
            new = set().union(*words) - {""}
        marked = [word for word in new if self.MARK in word]
        self._learn(list(new.difference(marked)))
        for word in marked:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return (b"".join(map(self.known.__getitem__, own)) for own in words)


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> _WordTokens:
    """One per Python worker: it runs many tasks, one at a time, and the words it knows serve them all."""
    return _WordTokens(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_file: str, *, capacity: int = 4096, end_id: int = 1, rows_at_once: int = 128) -> DataFrame:
    """Each document's pieces: ``piece`` from 0, ``start`` in its token ids, ``length`` and ``ids_crc32``.

    A column ``place`` (long) is kept where ``docs`` have one. A document is its token ids and ``end_id``; a null text counts as empty. The vocabulary is a
    file for the ``tokenizers`` library that drops white space; it is read once, on the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    placed = ["place"] if "place" in docs.columns else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokens = _word_tokens(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch, rows = whole.slice(at, rows_at_once), []
                own_places = [batch[c].to_pylist() for c in placed]
                for doc_id, ids, *place in zip(batch["doc_id"].to_pylist(), tokens.encode(batch["text"].to_pylist()), *own_places):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, crc32(own), *place))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 4])]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", *placed])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *placed)
    return texts.mapInArrow(run, ", ".join([PIECES, *(f"{c} long" for c in placed)]))


def pack(pieces: DataFrame, *, capacity: int = 4096, groups: int = 64) -> DataFrame:
    """``pieces`` (one row per ``doc_id`` and ``piece``, with a ``length``) with ``sequence_id`` and ``offset``.

    A sequence's pieces follow each other without a gap. With a column ``place`` (whole numbers from 0), early
    pieces go to early sequences as far as their lengths allow. ``pieces`` is read several times: store it.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_packing(counts, capacity, groups)), np.int64).reshape(-1, len(Run._fields))
    starts = runs[:, 0] << 48 | runs[:, 1]
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            own = runs[np.searchsorted(starts, length << 48 | number, side="right") - 1]
            turn = number - own[:, 1]
            sequence, offset = own[:, 3] + turn // own[:, 5], own[:, 4] + turn % own[:, 5] * length
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    in_order = "place" in columns
    at, bucket = (["place"], F.shiftright("place", TOGETHER)) if in_order else ([], None)
    rows = numbered(pieces.withColumn("at", F.struct(*at, "doc_id", "piece")), "length", "at", "number", bucket=bucket)
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    packed = rows.select(*columns, F.col("number").cast("long")).mapInArrow(run, f"{schema}, sequence_id long, offset long")
    return _in_order(packed) if in_order else packed


def _in_order(packed: DataFrame) -> DataFrame:
    """``packed`` with its sequences numbered by the first place in each."""
    packed = StageStore.new_run(packed.sparkSession, "packing").put("packed", packed)
    firsts = packed.groupBy("sequence_id").agg(F.min("place").alias("place")).withColumn("all", F.lit(0))
    firsts = firsts.withColumn("at", F.struct("place", "sequence_id"))
    order = numbered(firsts, "all", "at", "number", bucket=F.shiftright("place", TOGETHER)).select("sequence_id", "number")
    return packed.join(order, "sequence_id").select(*packed.columns[:-2], F.col("number").cast("long").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary_file: str, *, capacity: int = 4096) -> DataFrame:
    """Tokenise and pack all ``docs``, in the order of their column ``place`` if they have one; none give an empty result."""
    pieces = token_pieces(docs, vocabulary_file, capacity=capacity)
    return pack(StageStore.new_run(docs.sparkSession, "packing").put("pieces", pieces), capacity=capacity)
