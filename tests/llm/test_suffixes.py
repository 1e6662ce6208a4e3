"""Repeated passages: planted ones are found with their exact borders, distinct texts have none."""

import random

from tokolens.llm.suffixes import repeated_passages


def _words(rnd, n):
    return [f"w{rnd.randrange(10**6)}" for _ in range(n)]


def test_planted_passages(spark):
    rnd = random.Random(2)
    shared, long, short = _words(rnd, 50), _words(rnd, 700), _words(rnd, 49)
    texts, expected = [], {}
    for i in range(40):
        before, after = _words(rnd, rnd.randrange(120)), _words(rnd, rnd.randrange(120))
        middle = {0: shared, 1: long, 2: short, 3: _words(rnd, 60)}[i % 4]
        if i % 4 < 2:
            expected[i] = (len(before), len(before) + len(middle))
        texts.append("  \n".join(before + [w.upper() for w in middle] + after))
    texts += [None, "", "one two", "same " * 400, "Mixed " + " ".join(_words(rnd, 20_000))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = repeated_passages(docs).collect()
    assert {r.doc_id: (r.start_word, r.end_word) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.other_doc_id != r.doc_id and r.other_doc_id % 4 == r.doc_id % 4 for r in rows)
    assert repeated_passages(docs.limit(0)).count() == 0


def _spans(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {(r.doc_id, r.start_word, r.end_word): r for r in repeated_passages(docs).collect()}


def test_passages_that_end_in_a_common_line(spark):
    rnd = random.Random(3)
    line = _words(rnd, 40)
    passages = [_words(rnd, 11) + line for _ in range(20)]
    texts = [_words(rnd, 30) + p + _words(rnd, 30) for p in passages * 2] + [_words(rnd, 9) + line + _words(rnd, 9) for _ in range(100)]
    assert set(_spans(spark, texts)) == {(i, 30, 81) for i in range(40)}


def test_every_place_of_a_passage(spark):
    rnd = random.Random(5)
    passage, gap = _words(rnd, 60), _words(rnd, 20)
    assert set(_spans(spark, [passage + gap + passage, gap[:5] + passage])) == {(0, 0, 60), (0, 80, 140), (1, 5, 65)}


def test_links_of_adjoining_passages(spark):
    rnd = random.Random(6)
    p, q, r = (_words(rnd, 60) for _ in range(3))
    spans = _spans(spark, [p + q, r + q, p, r])
    assert {key: row.other_doc_ids for key, row in spans.items()} == {
        (0, 0, 120): [1, 2], (1, 0, 120): [0, 3], (2, 0, 60): [0], (3, 0, 60): [1]
    }
