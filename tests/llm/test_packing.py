"""Packing: the plan is valid and close to the lower bound, and pieces give back the token ids."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tokolens.llm.packing import pack_documents, plan_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _sequences(counts, capacity):
    """Contents by sequence, after checking that every piece has one place and no gap is left."""
    found, numbers = defaultdict(list), defaultdict(list)
    for r in plan_packing(counts, capacity):
        for i in range(r.count):
            found[r.sequence + i // r.each].append((r.offset + i % r.each * r.length, r.length))
            numbers[r.length].append(r.first + i)
    assert {n: sorted(x) for n, x in numbers.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for parts in found.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(found)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_close_to_the_lower_bound(seed):
    rnd = random.Random(seed)
    lengths = [min(4096, max(1, int(rnd.lognormvariate(6.5 + seed % 3 / 2, 1)))) for _ in range(4000)]
    assert _sequences(Counter(lengths), 4096) <= sum(lengths) / 4096 * 1.03 + 1


def _best_fit(lengths, capacity):
    """Sequences when each piece, longest first, goes where the least room is left that holds it."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        opened += at == len(rooms)
        insort(rooms, (capacity if at == len(rooms) else rooms.pop(at)) - length)
    return opened


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("draw", [
    lambda rnd: rnd.randint(600, 2500),
    lambda rnd: rnd.randint(1200, 2900),
    lambda rnd: min(4096, int(rnd.lognormvariate(7.3, 0.4))),
    lambda rnd: min(4096, 1 + int(rnd.lognormvariate(6.5, 1))),
])
def test_plan_is_as_tight_as_best_fit(draw, seed):
    rnd = random.Random(seed)
    lengths = [draw(rnd) for _ in range(4000)]
    assert _sequences(Counter(lengths), 4096) <= _best_fit(lengths, 4096)


def test_plan_of_odd_counts():
    assert _sequences({}, 4096) == 0
    assert _sequences({4096: 3, 1: 5000}, 4096) == 5
    assert _sequences({2049: 7, 2047: 7}, 4096) == 7
    assert _sequences({3000: 2, 513: 1, 512: 3, 7: 1}, 4096) == 2


def test_documents_round_trip(spark):
    texts = ["Some words, and it's more.", None, "", "  \n ", "ÀÉ ñ\x1cx y\ty <|endoftext|> z", "word other " * 6000, "a" * 9000, "same"] + ["same"] * 40
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs, VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 4096)))
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert [r.start for r in pieces] == list(range(0, len(ids), 4096)) and sum(r.length for r in pieces) == len(ids)
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
