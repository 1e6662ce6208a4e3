"""Text quality, learnt from trusted good texts and unlabelled ones (positive-unlabelled learning).

Unlabelled text holds good and bad, so its loss as negatives is corrected by the good texts' share
of it: with class prior p, the risk is p * loss(good as good) + (loss(unlabelled as bad) - p *
loss(good as bad)). The bracket estimates a loss and can't truly be negative; when overfitting
drives it below zero, its gradient is reversed. The prior is estimated as the share of good texts
among the labelled ones, which also set the scale that turns the classifier's output into the
probability of label 1.

Features are the order of letter, digit, space and punctuation classes, and how words repeat, over
whole texts, so they hold for any language. A null text counts as empty and gets a score like any
other. With no good text to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolens.llm.ngrams import minimise, unit_rows

BUCKETS = 1024
LOWER, UPPER, DIGIT = 1, 2, 3


def _byte_classes() -> np.ndarray:
    """A class for every UTF-8 byte: letters and digits by kind, all else (punctuation, spaces) by itself."""
    classes = np.arange(256, dtype=np.uint32)
    for low, high, kind in (("a", "z", LOWER), ("A", "Z", UPPER), ("0", "9", DIGIT)):
        classes[ord(low) : ord(high) + 1] = kind
    classes[128:] = LOWER
    return classes


CLASSES = _byte_classes()


def style_features(text: str | None) -> np.ndarray:
    """Hashed trigrams of character classes (runs of a letter class count once), and three word ratios."""
    data = (text or "").encode("utf-8", "replace")
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    kinds = kinds[(np.diff(kinds, prepend=0) != 0) | (kinds > DIGIT)]
    codes = (kinds[:-2] * np.uint32(31) + kinds[1:-1]) * np.uint32(131) + kinds[2:] * np.uint32(7) if len(kinds) > 2 else kinds
    counts = np.bincount(codes % np.uint32(BUCKETS), minlength=BUCKETS).astype(np.float32)
    words = data.split()
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:])) / n
    return np.concatenate([unit_rows(counts[None])[0], [1, repeats, len(set(words)) / n, min(n, 50) / 50]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (features @ self.weights) + self.shift, -30, 30)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-4) -> np.ndarray:
    """Linear weights with the smallest non-negative unbiased risk, for the logistic loss."""

    def slope(weights: np.ndarray) -> np.ndarray:
        on_good, on_all = good @ weights, unlabelled @ weights
        as_good = -good.T @ _sigmoid(-on_good) / len(good)
        as_bad = unlabelled.T @ _sigmoid(on_all) / len(unlabelled) - prior * (good.T @ _sigmoid(on_good)) / len(good)
        bad_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        return (prior * as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * weights

    return minimise(slope, (good.shape[1],), rate=0.1)


def _features_of(docs: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the few documents in ``ids``, on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [style_features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": pa.array(found, pa.binary())})

    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "quality", "text")
    rows = sorted(chosen.mapInArrow(run, "doc_id long, quality int, features binary").collect(), key=lambda r: r.doc_id)
    features = np.array([np.frombuffer(r.features, np.float32) for r in rows]).reshape(len(rows), BUCKETS + 4)
    return features, np.array([-1 if r.quality is None else r.quality for r in rows])


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 5000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled and as many unlabelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    """
    known = labels.filter("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    at_random = [F.xxhash64("doc_id"), F.col("doc_id")]
    labelled, quality = _features_of(docs, known.orderBy(*at_random).limit(sample_rows))
    some = docs.select("doc_id", F.lit(None).cast("int").alias("quality")).orderBy(*at_random).limit(sample_rows)
    unlabelled, _ = _features_of(docs, some)
    good = labelled[quality == 1] if len(quality) else labelled
    if not len(good):
        return QualityModel(np.zeros(BUCKETS + 4, np.float32))
    weights = fit(good, unlabelled, prior=(quality == 1).mean())
    if (quality == 1).all():
        return QualityModel(weights)
    outputs = np.stack([labelled @ weights, np.ones(len(labelled))], axis=1)
    scale, shift = minimise(lambda w: outputs.T @ (_sigmoid(outputs @ w) - quality) / len(quality), (2,), rate=0.05, steps=1500)
    return QualityModel(weights, float(scale), float(shift))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability that its text has label 1, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.score(style_features(text.as_py())) for text in batch["text"]], np.float64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(found)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
