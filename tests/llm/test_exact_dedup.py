"""Exact duplicates against plain grouping in Python, with odd rows and a filter that is too small."""

import hashlib
import re

import pytest

from tokolens.llm.exact_dedup import duplicate_groups, keep_first_copies

TEXTS = ["a b", "a  b", "a\t\nb", " a b", None, "", " ", "\n\n", "A b", "a b", "long " * 50_000, "long  " * 50_000, "x", "x", "x"]


def _docs(spark, texts=TEXTS):
    rows = [(i * 7 % 101, t, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash long, sha string")


def _norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_groups_equal_plain_grouping(spark, bits):
    docs = _docs(spark)
    by_text = {}
    for r in docs.collect():
        by_text.setdefault(_norm(r.text), []).append(r.doc_id)
    got = {r.doc_id: r for r in duplicate_groups(docs, bits).collect()}
    assert len(got) == len(TEXTS)
    for text, ids in by_text.items():
        for i in ids:
            sha = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[i]) == (i, min(ids), len(ids), i == min(ids), sha)


def test_kept_rows_have_all_columns(spark):
    docs = _docs(spark)
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    firsts = {r.keep_id for r in duplicate_groups(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(firsts)


def test_one_row_stays_for_each_text_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b "), (None, "b"), (None, "c"), (3, "c"), (2, "c"), (2, "d"), (None, "e")]
    kept = keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, "a"), (None, "b"), (None, "b "), (2, "c"), (2, "d"), (None, "e")]))


def test_empty_table(spark):
    docs = _docs(spark).limit(0)
    assert duplicate_groups(docs).count() == 0
    assert keep_first_copies(docs).count() == 0
