"""Exact duplicates of whole texts, found with a two-pass Bloom filter.

The first pass marks two bits per text in a filter of fixed size and keeps the bits that were hit
more than once. The second pass tests every text against those bits: a text with a bit that was hit
once is certainly unique and passes straight through. Only the possibly repeated ones are grouped
by their SHA-256. A filter that is too small for the corpus sends more rows into the grouping but
never changes the result.

Texts are equal when they are identical after every run of ASCII white space is made one space; a
null text counts as empty. Of equal texts the row with the smallest ``doc_id`` stays; in
``duplicate_groups`` it identifies a row and is never null. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.functions.skew import salted_join
from tokolens.plans.stages import StageStore

WORD = 64  # bits of the filter that one row of its table holds


def normalised_text(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _positions(filter_bits: int) -> list[Column]:
    """The two bits of a text, one from either half of its 64-bit hash."""
    return [F.pmod(half, F.lit(filter_bits)) for half in (F.shiftrightunsigned("hash", 32), F.col("hash").bitwiseAND(0xFFFFFFFF))]


def repeated_bits(hashes: DataFrame, filter_bits: int) -> DataFrame:
    """The filter: 64-bit words of the bits that more than one row of ``hashes`` has hit."""
    hits = hashes.select(F.explode(F.array_distinct(F.array(*_positions(filter_bits)))).alias("bit"))
    twice = hits.groupBy("bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    mask = F.expr(f"shiftleft(1L, cast(bit % {WORD} as int))")
    return twice.groupBy((F.col("bit") / WORD).cast("long").alias("word")).agg(F.bit_or(mask).alias("bits"))


def flag_possible_repeats(docs: DataFrame, filter_bits: int = 1 << 26) -> DataFrame:
    """Every row of ``docs`` in the struct ``doc``, with its text's ``sha`` and ``maybe_repeated``.

    The filter has ``filter_bits / 64`` rows at most, so it is broadcast whatever the corpus size
    (the default takes 16 MB); about ten bits for each text keep the grouping small.
    """
    rows = docs.select(F.struct("*").alias("doc"), normalised_text().alias("norm"))
    rows = rows.select("doc", F.sha2("norm", 256).alias("sha"), F.xxhash64("norm").alias("hash"))
    repeated = repeated_bits(rows.select("hash"), filter_bits)
    maybe = F.lit(True)
    for i, position in enumerate(_positions(filter_bits)):
        words = F.broadcast(repeated.withColumnsRenamed({"word": f"word{i}", "bits": f"bits{i}"}))
        rows = rows.withColumn(f"bit{i}", position)
        rows = rows.join(words, (F.col(f"bit{i}") / WORD).cast("long") == F.col(f"word{i}"), "left")
        hit = F.expr(f"shiftright(bits{i}, cast(bit{i} % {WORD} as int)) & 1L") == 1
        maybe = maybe & F.coalesce(hit, F.lit(False))
    return rows.select("doc", "sha", maybe.alias("maybe_repeated"))


def duplicate_groups(docs: DataFrame, filter_bits: int = 1 << 26) -> DataFrame:
    """Per document: which document stays for its text, how many share the text, and whether it stays."""
    flagged = flag_possible_repeats(docs.select("doc_id", "text"), filter_bits)
    flagged = flagged.select("doc.doc_id", F.col("sha").alias("text_sha256"), "maybe_repeated")
    flagged = StageStore.new_run(docs.sparkSession, "exact-dedup").put("flagged", flagged)
    possible = flagged.filter("maybe_repeated")
    groups = possible.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = salted_join(possible, groups, "text_sha256", F.col("doc_id"))
    alone = flagged.filter("not maybe_repeated").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"]
    return alone.select(columns).unionByName(grouped.select(columns))


def keep_first_copies(docs: DataFrame, filter_bits: int = 1 << 26) -> DataFrame:
    """``docs`` with one row for each text, all columns kept. Unique texts are not shuffled.

    Here ``doc_id`` may be null or stand in several rows: of equal texts one row with the smallest
    id stays, and one without an id only if none has one. Every task first reduces a text's rows to one.
    """
    flagged = flag_possible_repeats(docs, filter_bits)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id")
    kept = flagged.filter("maybe_repeated").groupBy("sha").agg(F.min_by("doc", order).alias("doc")).select("doc")
    return flagged.filter("not maybe_repeated").select("doc").union(kept).select("doc.*")
