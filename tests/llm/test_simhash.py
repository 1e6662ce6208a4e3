"""SimHash groups against all-pairs comparison, and fingerprints against a plain count of bits."""

import random
import re

import numpy as np
import pytest
import xxhash

from tokolens.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups, near_links, spanning_links
from tokolens.operators.components import connected_components


def _plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÉA b\tC", "a b c d", "a b c d e f a b c d", "x y z " * 40])
def test_fingerprint_bits(text):
    assert fingerprint(text, 4) % (1 << 64) == _plain_fingerprint(text, 4)


def _groups(values, bits):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def _near_values(rnd):
    values = set()
    for _ in range(12):
        base = rnd.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(7))) for _ in range(12)}
    return [v - (1 << 64) if v >> 63 else v for v in values]


def test_links_connect_all_near_fingerprints(spark):
    values = sorted(_near_values(random.Random(3)))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.component for r in connected_components(near_links(df)).collect()}
    unsigned = [v % (1 << 64) for v in values]
    expected = _groups(unsigned, 4)
    assert [values.index(got.get(v, v)) for v in values] == expected


def test_spanning_links_are_few():
    members = np.array([1 << i for i in range(60)], np.int64)
    assert len(spanning_links(members, 4)) == 59


def test_documents(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice("abcdefghijklmnop") * 3 + str(rnd.randrange(99)) for _ in range(300)) for _ in range(6)]
    texts += [t + " tail" for t in texts[:3]] + [texts[4].upper(), None, "", " "] + [texts[5]] * 30
    rows = [(1000 - i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    marks = [_plain_fingerprint(t, 4) for t in reversed(texts)]
    label = _groups(marks, 4)
    first = 1000 - len(texts) + 1
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {first + i: first + x for i, x in enumerate(label)}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(got.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_are_judged_by_their_own_text(spark):
    rnd = random.Random(5)
    one, two, three, four = (" ".join(str(rnd.randrange(10**6)) for _ in range(200)) for _ in range(4))
    rows = [(1, one, "a"), (7, one.upper(), "a"), (7, two, "b"), (None, three, "c"), (None, three, "c"), (None, four, "d"), (3, four, "d"), (9, None, "e"), (8, " ", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_per_group(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6], rows[8]], key=str)
    assert keep_one_per_group(docs.limit(0)).count() == 0
