"""The training-data operators with their production settings, as jobs over a folder of tables.

Each function takes (spark, base_dir), reads the whole table it is meant for from
``<base_dir>/<table>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokolens.llm import (
    divergence,
    exact_dedup,
    language_id,
    lines,
    main_text,
    mixing,
    packing,
    quality,
    ranking,
    simhash,
    suffixes,
    vector_search,
)
from tokolens.session import prepare


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every text of ``documents``, and how many share it."""
    return exact_dedup.duplicate_groups(_table(spark, base_dir, "documents"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs, left_out = _table(spark, base_dir, "documents"), language_id.held_out(4, 2)
    found = language_id.predict(docs, language_id.train(docs.filter(~left_out)))
    return found.select("doc_id", left_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a stream that holds the sources in smoothed shares."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary, capacity=4096)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, base_dir, "pages"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; 1 is predicted from a score of 0.3 on."""
    docs, left_out = _table(spark, base_dir, "documents"), language_id.held_out(5, 0)
    model = quality.train(docs, _table(spark, base_dir, "labels").filter(~left_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return quality.score(docs, model).select("doc_id", left_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that also stand word for word in another document."""
    return suffixes.repeated_passages(_table(spark, base_dir, "documents"), min_words=50)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best others for every fiftieth vector of ``embeddings``, by exact inner product."""
    return vector_search.top_k(_table(spark, base_dir, "embeddings"), F.pmod("vec_id", F.lit(50)) == 0, 5)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each text of ``benchmark`` best, by their terms."""
    return ranking.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), 20)


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as another document keeps them, and a digest of the text that is left."""
    kept = lines.drop_shared_lines(_table(spark, base_dir, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and each one's most typical words."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"), min_docs=30, smoothing=5, top_terms=50)
