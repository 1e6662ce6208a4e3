"""Turn a raw ``documents`` table into packed training sequences, one stored stage after another.

Texts without a recognisable language go, then exact copies, then near copies; what is left is
mixed by source and packed in that order. ``doc_id``, ``text``, ``lang`` and ``source`` are used, and all but the
last stage return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokolens.llm.exact_dedup import keep_first_copies
from tokolens.llm.language_id import drop_unknown_languages
from tokolens.llm.mixing import in_mixed_order
from tokolens.llm.packing import pack_documents
from tokolens.llm.simhash import keep_one_per_group
from tokolens.plans.stages import StageStore
from tokolens.session import prepare


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_unknown_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` is a stored table; its rows are packed in the order in which they were written."""
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.shiftleft(F.coalesce(file, F.lit(0).cast("long")), 40) + F.col("_metadata.row_index")
    placed = docs.select("doc_id", "text", place.alias("place"))
    return pack_documents(placed, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("place")


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_by_source", mix_by_source),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is stored before the next stage reads it."""
    docs = prepare(spark).read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    store = StageStore.new_run(spark, "corpus")
    for name, stage in STAGES:
        docs = store.put(name, stage(spark, docs, sf_dir))
    return docs
