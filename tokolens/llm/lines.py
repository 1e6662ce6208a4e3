"""Lines that many documents share (menus, licences, sign-offs), kept in one document only.

A line's key is the line without white space at its ends and with A to Z in lower case. Keys of
``min_chars`` characters or more that ``min_docs`` documents hold lose all their lines, except in the
document with the largest ``doc_id`` that holds them. All other lines stay, in their order.

Only hashes of lines are shuffled to find the shared keys. A document then meets the positions of its
dropped lines, not the lines themselves. Hashes have 96 bits, so two keys are not taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.functions.skew import salted_join
from tokolens.llm.terms import lower_ascii

WHITE_SPACE = " \t\n\x0b\f\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows (doc_id, version, at, key) for all lines with a key long enough.

    ``at`` is the line's position from 0; ``version`` tells texts apart that share a ``doc_id``.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    lines = lines.withColumn("line", lower_ascii(F.btrim("line", F.lit(WHITE_SPACE))))
    key = F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b")).alias("key")
    return lines.filter(F.char_length("line") >= min_chars).select("doc_id", "version", "at", key)


def shared_lines(keys: DataFrame, min_docs: int) -> DataFrame:
    """The keys that ``min_docs`` documents hold, each with its ``keeper``, the largest ``doc_id``.

    A document's repeats of a line are dropped first, dealt by line and document, so a line that very
    many documents hold is counted in many tasks.
    """
    counts = keys.select("key", "doc_id").distinct().groupBy("key").agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    return counts.filter(F.col("docs") >= min_docs).select("key", "keeper")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``, and the columns ``n_lines`` (before) and ``n_dropped``.

    Every row stays, also one without any line left, whose text is empty then; so is a null text.
    Rows with the same ``doc_id`` are one document when documents are counted, yet each keeps or loses
    its own lines. Rows without a ``doc_id`` count as no document and lose every shared line. Other
    columns pass unchanged, except that columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    keys = line_keys(docs, min_chars)
    found = salted_join(keys, shared_lines(keys, min_docs), "key", F.struct("doc_id", "version"))
    found = found.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = found.groupBy(F.col("doc_id").alias("id"), "version").agg(F.collect_set("at").alias("dropped"))

    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("doc"), F.xxhash64("text").alias("hash"), split_lines(F.col("text")).alias("lines"))
    rows = rows.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("version")), "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    text = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    made = {"text": text, "n_lines": F.size("lines").cast("long"), "n_dropped": F.size(gone).cast("long")}
    names = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    return rows.select(*[made[c].alias(c) if c in made else F.col("doc")[c].alias(c) for c in names])
