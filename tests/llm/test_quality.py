"""Quality classifier: held-out ranking, odd texts and tables without labels."""

import os

import numpy as np
from pyspark.sql import functions as F

from tokolens.llm.language_id import held_out
from tokolens.llm.quality import BUCKETS, fit, score, style_features, train


def test_held_out_ranking(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.filter(~held_out(5, 0)))
    rows = score(docs, model).join(labels.filter(held_out(5, 0)), "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.97
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.95


def test_unlabelled_good_texts_are_not_learnt_as_bad():
    random = np.random.default_rng(0)
    good, bad = random.normal(1, 0.7, (400, 2)), random.normal(-1, 0.7, (400, 2))
    good[:, 1] = bad[:, 1] = 1
    weights = fit(good[:200], np.concatenate([good[200:], bad[:200]]), prior=0.5)
    assert ((good @ weights) > 0).mean() > 0.9 and ((bad @ weights) < 0).mean() > 0.9


def test_odd_texts(spark):
    texts = [None, "", " ", "a", "Words in a line. " * 20_000, "퟿\U0001f600", "A!! B!! C!!", "plain words here."] * 6
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 8 == 6, 0).when(F.col("doc_id") % 8 == 7, 1).alias("quality"))
    got = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert len(got) == len(texts) and all(0 <= x <= 1 for x in got.values())
    assert got[7] > 0.5 > got[6] and got[0] == got[1]
    untrained = train(docs, labels.limit(0))
    assert {r.score for r in score(docs, untrained).collect()} == {0.5}
    assert score(docs.limit(0), untrained).count() == 0
    assert len(style_features(None)) == BUCKETS + 4
