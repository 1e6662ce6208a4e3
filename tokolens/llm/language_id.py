"""Language of a text by error-correcting output codes.

Every language has a codeword of bits; each bit splits the languages in two, and a linear
classifier over character n-grams learns that split. A text gets the language whose codeword costs
least, each bit's error weighted by the classifier's loss, so one wrong bit is outvoted. A text
for which no language stands out is marked ambiguous.

The classifiers are fitted on at most ``sample_rows`` labelled rows, as many for each language,
from a window of ``snippet_chars`` characters of each; prediction reads whole texts. A null text or
one without a letter is ``und`` with score 0. Rows with a null ``lang`` are predicted but not learnt
from; with no labelled row at all every text is ``und``, and the filter keeps all that have a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.llm.ngrams import byte_trigrams, minimise, unit_rows

UNKNOWN = "und"


def codewords(classes: int, bits: int = 15) -> np.ndarray:
    """A row of ``bits`` values -1 or 1 for each class, far apart; all splits when there are no more than that."""
    if classes < 2:
        return np.ones((classes, 0), np.float32)
    if 2 ** (classes - 1) - 1 <= bits:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=classes - 1)][1:], np.float32).T
    bits = max(bits, 4 * int(np.ceil(np.log2(classes))))
    random = np.random.default_rng(0)
    tries = (random.choice(np.array([-1, 1], np.float32), (classes, bits)) for _ in range(200))
    return max(tries, key=lambda code: (bits - (code @ code.T - np.eye(classes) * 2 * bits)).min())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # n-gram buckets x bits

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Per text (rows of n-gram counts) the languages' shares, by loss-weighted distance to their codewords."""
        margins = unit_rows(counts) @ self.weights
        losses = np.logaddexp(0, -margins[:, None, :] * self.code).sum(axis=2)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return shares / shares.sum(axis=1, keepdims=True)


def train(docs: DataFrame, *, sample_rows: int = 4000, snippet_chars: int = 1000, buckets: int = 4096) -> LanguageModel:
    """Fit the bit classifiers on rows of ``docs`` that have a ``lang``."""
    row_id = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    labelled = docs.filter("lang is not null and text is not null").select(row_id, "lang", "text")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    each = max(1, sample_rows // max(1, len(languages)))
    chosen = labelled.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(64)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):  # by parts first, so that no task gets a whole language
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= each).drop("n")
    room = F.greatest(F.length("text") - snippet_chars, F.lit(0)) + 1
    snippet = F.substring("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(snippet_chars))
    chosen = F.broadcast(chosen.select("doc_id", "lang").distinct())
    rows = labelled.select("doc_id", "lang", snippet.alias("text")).join(chosen, ["doc_id", "lang"]).collect()
    code = codewords(len(languages))
    random = np.random.default_rng(0)
    texts, targets = [], []
    for row in sorted(rows, key=lambda r: r.doc_id):
        start = random.integers(0, max(1, len(row.text) - 30))
        texts += [row.text, row.text[start : start + 30]]  # short texts are learnt too
        targets += [code[languages.index(row.lang)]] * 2
    if not code.size:
        return LanguageModel(languages, code, np.zeros((buckets, 0), np.float32))
    x = np.empty((len(texts), buckets), np.float32)  # filled row by row, as it is the most that the driver holds
    for i, text in enumerate(texts):
        x[i] = unit_rows(byte_trigrams(text, buckets)[None])[0]
    y = np.array(targets)

    def slope(weights: np.ndarray) -> np.ndarray:
        return x.T @ (-y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30)))) / len(x) + 1e-5 * weights

    return LanguageModel(languages, code, minimise(slope, (buckets, code.shape[1])))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _predicted(texts: pa.Array, has_letter: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    known = np.array(has_letter.to_pylist(), bool) & bool(model.languages)
    names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
    if known.any():
        counts = np.array([byte_trigrams(t.as_py(), model.weights.shape[0]) for t, k in zip(texts, known) if k])
        shares = model.probabilities(counts)
        names[known] = np.array(model.languages, object)[shares.argmax(axis=1)]
        scores[known] = shares.max(axis=1)
    return names, scores


def predict(docs: DataFrame, model: LanguageModel, *, min_score: float = 0.35, rows_at_once: int = 256) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the language's share, 0 to 1) and ``ambiguous`` (score under ``min_score``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                names, scores = _predicted(batch["text"], batch["has_letter"], model)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(scores), "ambiguous": pa.array(scores < min_score),
                })

    rows = docs.select(F.col("doc_id").cast("long"), "text", _has_letter().alias("has_letter"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(parts: int, left_out: int) -> Column:
    """Whether a document is kept out of training: a fixed share, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == left_out


def drop_unknown_languages(docs: DataFrame, *, min_score: float = 0.35, rows_at_once: int = 256) -> DataFrame:
    """``docs`` without the texts that have no letters or no language that stands out.

    Each row is judged by its own text, whatever its ``doc_id``. When no row has a ``lang``, no
    language can be told from another, so only texts without letters go.
    """
    model, lettered = train(docs), docs.filter(_has_letter())
    if not model.languages:
        return lettered

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                _, scores = _predicted(batch["text"], pa.array(np.ones(batch.num_rows, bool)), model)
                yield batch.filter(pa.array(scores >= min_score))

    return lettered.mapInArrow(run, docs.schema)
