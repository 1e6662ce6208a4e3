"""How far the word use of each source lies from the other sources of its language, and in which words.

Every source gets a smoothed share for each term of its language's vocabulary, in whole billionths. A
source's distance to another one is the sum of absolute differences over the whole vocabulary, terms
that neither uses often included.

Most of those differences are the same number over and over: a source uses most terms once, twice or
not at all. So the vocabulary is put in an order in which equal counts stand together, and a source's
shares become runs of equal values. For two sources only the points where either one's run ends are
visited, and each difference is multiplied by the length it holds for. The vocabulary is dealt into
blocks of a bounded size; distances add up over blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.llm.terms import words
from tokolens.plans.stages import StageStore

GROUP = ["lang", "source"]
SORTED_BY = 8  # the order of a block's terms is settled by their shares in that many sources


def _share(count: str, total: str, terms: str, smoothing: int) -> Column:
    """Share of a term in billionths, as exact whole numbers; NULL without a vocabulary."""
    wide = "decimal(38,0)"
    part, whole = f"1000000000 * (cast({count} as {wide}) + {smoothing})", f"{total} + {smoothing} * cast({terms} as {wide})"
    return F.expr(f"1 + ({part}) div nullif({whole}, 0)")


def _runs(places: np.ndarray, shares: np.ndarray, other: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and values of the runs of a column that is ``other`` except at ``places``."""
    column = np.full(length, other, np.int64)
    column[places] = shares
    starts = np.flatnonzero(np.diff(column, prepend=column[:1] - 1))
    return starts, column[starts]


def block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs of sources over one block of terms.

    ``block`` has a row (lang, source, term, share) for each term that a source uses, and one without a
    term for every source, whose share is that of an unused term.
    """
    marks, used = block[block["term"].isna()], block[block["term"].notna()]
    terms, names = pd.factorize(used["term"])
    sources = pd.Index(marks["source"])
    source, shares = sources.get_indexer(used["source"]), used["share"].to_numpy(np.int64)
    by_size = np.argsort(-np.bincount(source, minlength=len(sources)), kind="stable")
    dense = np.repeat(marks["share"].fillna(0).to_numpy(np.int64)[by_size[:SORTED_BY], None], len(names), axis=1)
    for row, number in enumerate(by_size[:SORTED_BY]):
        dense[row, terms[source == number]] = shares[source == number]
    place = np.argsort(np.lexsort(dense[::-1])) if len(names) else np.empty(0, np.int64)

    order = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[order], np.arange(len(sources) + 1))
    columns = []
    for number, unused in enumerate(marks["share"].fillna(0).astype(np.int64)):
        own = order[bounds[number] : bounds[number + 1]]
        columns.append(_runs(place[terms[own]], shares[own], unused, len(names)))
    first, second, distance = [], [], []
    for a, (starts, values) in enumerate(columns):
        for b in range(a + 1, len(columns)):
            others, other_values = columns[b]
            cuts = np.union1d(starts, others)
            here = values[np.searchsorted(starts, cuts, "right") - 1] if len(cuts) else cuts
            there = other_values[np.searchsorted(others, cuts, "right") - 1] if len(cuts) else cuts
            first.append(a), second.append(b)
            distance.append(int(np.abs(here - there) @ np.diff(cuts, append=len(names))))
    lang = block["lang"].iloc[0]
    return pd.DataFrame({"lang": lang, "a": sources[first], "b": sources[second], "value": np.array(distance, np.int64)})


def source_divergence(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50, *, block_entries: int = 1 << 15
) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): each source's distances and its most typical terms.

    Part ``pair`` has every other source of the language with its distance; part ``term`` the
    ``top_terms`` terms whose share in the source exceeds the language's most. Ranks start at 1 with the
    largest value; equal ones go by the item's text. A language's vocabulary are the terms in at least
    ``min_docs`` of its documents.

    Null ``text``, ``lang`` and ``source`` count as empty text. Every row is a document. A source
    without terms, and a language without a vocabulary (all distances 0), have their pairs too; an
    empty table gives an empty result. A block holds about ``block_entries`` uses of terms by sources.
    """
    store = StageStore.new_run(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    each = docs.select("lang", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).filter("term <> ''")
    vocabulary = each.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") >= min_docs)
    used = docs.select(*GROUP, F.explode(words(F.col("text"))).alias("term")).filter("term <> ''")
    used = used.groupBy(*GROUP, "term").agg(F.count(F.lit(1)).alias("n"))
    used = store.put("used", used.join(vocabulary.select("lang", "term"), ["lang", "term"], "left_semi"))

    in_lang = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.count(F.lit(1)).alias("entries"))
    sizes = in_lang.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"), F.sum("entries").alias("entries")
    )
    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total", "entries"])
    groups = groups.withColumn("blocks", F.ceil(F.col("entries") / block_entries)).withColumn("zero", F.lit(0))
    groups = store.put("groups", groups)

    rows = used.join(groups, GROUP).withColumn("share", _share("n", "total", "terms", smoothing))
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0)))).alias("block")
    marks = groups.select(*GROUP, F.lit(None).cast("string").alias("term"), _share("zero", "total", "terms", smoothing).alias("share"), numbers)
    dealt = rows.select(*GROUP, "term", "share", F.pmod(F.xxhash64("term"), "blocks").alias("block")).unionByName(marks)
    distances = dealt.groupBy("lang", "block").applyInPandas(block_distances, "lang string, a string, b string, value long")
    distances = distances.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])).alias("pair")
    pairs = distances.select("lang", both, "value").select("lang", "pair.*", F.lit("pair").alias("part"), "value")

    typical = rows.join(in_lang.select("lang", "term", "lang_n"), ["lang", "term"])
    excess = F.col("share") - _share("lang_n", "lang_total", "terms", smoothing)
    typical = typical.select(*GROUP, F.col("term").alias("item"), F.lit("term").alias("part"), excess.alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    columns = [*GROUP, "part", "item", "value", rank]
    return pairs.select(columns).unionByName(typical.filter("value > 0").select(columns).filter(F.col("rank") <= top_terms))
