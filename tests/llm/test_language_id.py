"""Language identification: held-out accuracy, odd texts, and codewords that are far apart."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokolens.llm.language_id import codewords, drop_unknown_languages, held_out, predict, train


@pytest.mark.parametrize("classes", [2, 3, 4, 9, 40])
def test_codewords_are_distinct(classes):
    code = codewords(classes)
    assert all((a != b).sum() >= max(1, code.shape[1] // 5) for a, b in combinations(code, 2))


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    model = train(docs.filter(~held_out(4, 2)))
    rows = docs.filter(held_out(4, 2)).join(predict(docs, model), "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_odd_texts(spark):
    words = {"xx": "thing other there ", "yy": "ñandú año señor ", "zz": "über straße könig "}
    rows = [(i, words[k] * (1 + i % 3), k, "clash") for i, k in enumerate([*words] * 8)]
    odd = [(100, None), (101, ""), (102, "123 !?"), (103, "thing other " * 30_000), (104, "ÜBER KÖNIG")]
    docs = spark.createDataFrame(rows + [(i, t, None, "clash") for i, t in odd], "doc_id long, text string, lang string, score string")
    model = train(docs)
    got = {r.doc_id: (r.lang_pred, r.ambiguous) for r in predict(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i] for i in range(100, 105)] == [("und", True)] * 3 + [("xx", False), ("zz", False)]
    assert all(got[i][0] == k for i, _, k, _ in rows)
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns and kept.filter(F.col("doc_id") >= 100).count() == 2


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert predict(docs, train(docs)).first().lang_pred == "und"
    assert predict(docs.limit(0), train(docs.limit(0))).count() == 0
    one = docs.withColumn("lang", F.lit("xx"))
    assert predict(one, train(one)).first()[1:3] == ("xx", 1.0)


def test_filter_without_labels_keeps_texts_with_letters(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (None, "größe", None), (1, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in drop_unknown_languages(docs).collect()} == {"some words", "größe", "other words"}


def test_filter_judges_rows_by_their_own_text(spark):
    words = {"xx": "thing other there ", "yy": "ñandú año señor "}
    rows = [(None if i % 2 else 7, words[k] * (i + 1), k) for i in range(8) for k in words]
    docs = spark.createDataFrame([*rows, (7, "123", None), (None, "", None)], "doc_id long, text string, lang string")
    assert sorted(r.text for r in drop_unknown_languages(docs).collect()) == sorted(t for _, t, _ in rows)
