"""The best documents for each item against scoring all of them in DuckDB, with odd rows (made up for the tests)."""

import pytest

from tests.conftest import sf_dir
from tests.llm.tables import assert_equals_sql, documents
from tokolens.llm.ranking import rank_documents


@pytest.mark.parametrize("scale,item_bytes", [("sf0.01", 1 << 24), ("odd", 3000)])
def test_equals_sql(spark, scale, item_bytes):
    docs, items = documents(spark, scale), spark.read.parquet(f"{sf_dir(scale)}/benchmark.parquet")
    assert_equals_sql(rank_documents(docs, items, item_bytes=item_bytes), "ranked_documents", documents=docs, benchmark=items)


def test_odd_rows(spark):
    many = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", "?! .", "Été l'été", "ÉTÉ", "the cat", "THE-CAT", "the dog 7", "cat " * 50_000, many, many + " w7 w7", "the " * 9]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts * 3)], "doc_id long, text string, score int")
    items = [(1, None), (2, ""), (3, "the cat, the cat"), (4, "été 7"), (5, many), (6, "absent"), (None, "dog"), (7, "w1 " * 70)]
    items = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int")
    result = rank_documents(docs, items)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert_equals_sql(result, "ranked_documents", documents=docs, benchmark=items)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (3, "red fox"), (3, "red fox"), (1, "red fox"), (4, "hen")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (1, "red")], "item_id long, text string")
    found = [tuple(r) for r in rank_documents(docs, items).orderBy("rank").collect()]
    assert [row[:3] for row in found] == [(1, 1, 1), (1, 2, 3), (1, 3, 3), (1, 4, None)]
    once = spark.createDataFrame([(1, "red fox")], "item_id long, text string")
    assert found == [tuple(r) for r in rank_documents(docs, once).orderBy("rank").collect()]


def test_empty_tables(spark):
    docs, items = documents(spark), spark.read.parquet(f"{sf_dir('sf0.001')}/benchmark.parquet")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
