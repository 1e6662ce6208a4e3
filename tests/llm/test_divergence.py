"""Distances between sources against dense counts in DuckDB, with odd rows (made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from tests.llm.tables import assert_equals_sql, documents
from tokolens.llm.divergence import source_divergence


@pytest.mark.parametrize("scale,block_entries", [("sf0.01", 1 << 15), ("odd", 500)])
def test_equals_sql(spark, scale, block_entries):
    docs = documents(spark, scale)
    assert_equals_sql(source_divergence(docs, block_entries=block_entries), "source_divergence", documents=docs)


def test_odd_rows(spark):
    rows = [(None, "en", "a"), ("", None, None), ("Ünder ünder x1x", "en", None), ("THE the", "en", "b")]
    rows += [("the and the", "en", "b"), ("the and and É", "en", "a"), ("words", "xx", "a"), ("words", "xx", "b"), ("alone", "yy", "a")] * 15
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, term int")
    result = source_divergence(docs)
    assert_equals_sql(result, "source_divergence", documents=docs)
    found = {(r.lang, r.source, r.item): r.value for r in result.filter("part = 'pair'").collect()}
    assert found["xx", "a", "b"] == 0 and found["en", "a", "b"] == found["en", "b", "a"] > 0
    assert not any(lang in ("", "yy") for lang, _, _ in found)


def test_counts_beyond_64_bits(spark):
    from tokolens.llm.divergence import _share

    row = spark.range(1).select(F.lit(3 * 10**12).alias("n"), F.lit(7 * 10**12).alias("total"), F.lit(4).alias("terms"))
    assert row.select(_share("n", "total", "terms", 5)).first()[0] == 1 + 10**9 * (3 * 10**12 + 5) // (7 * 10**12 + 20)


def test_empty_table(spark):
    assert source_divergence(documents(spark).limit(0)).count() == 0
