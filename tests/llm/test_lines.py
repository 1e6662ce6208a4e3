"""Lines that documents share, against a DuckDB statement and on rows worked out by hand (made up for the tests)."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.tables import assert_equals_sql, documents
from tokolens.llm.lines import drop_shared_lines

MENU = "Home | News | Contact | About"


def _digest(kept):
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql(spark, scale):
    docs = documents(spark, scale)
    result = _digest(drop_shared_lines(docs))
    assert result.agg(F.sum("n_dropped")).first()[0] > 0
    assert_equals_sql(result, "shared_lines", documents=docs)


def test_only_the_last_document_keeps_a_shared_line(spark):
    rows = [
        (1, f"{MENU}\nfirst\n{MENU}"),
        (2, f"second\n\t {MENU.upper()}\r\n"),
        (9, f"{MENU}\nlast\n {MENU}"),
        (4, None),
        (5, ""),
        (6, MENU + "\u0085"),  # not white space here, so another line
        (7, "short line\nshort line"),
        (None, f"{MENU}\nwithout an id"),
    ]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, n_lines int, lines string, id int")
    kept = drop_shared_lines(docs)
    assert kept.columns == [*docs.columns, "n_dropped"]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.lines, r.id) for r in kept.collect()}
    assert found == {
        1: ("first", 3, 2, "x", 2),
        2: ("second\n", 3, 1, "x", 2),
        9: (f"{MENU}\nlast\n {MENU}", 3, 0, "x", 2),
        4: ("", 1, 0, "x", 2),
        5: ("", 1, 0, "x", 2),
        6: (MENU + "\u0085", 1, 0, "x", 2),
        7: ("short line\nshort line", 2, 0, "x", 2),
        None: ("without an id", 2, 1, "x", 2),
    }


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, f"{MENU}\na"), (1, f"b\n{MENU}"), (1, f"b\n{MENU}"), (2, MENU)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_shared_lines(docs).agg(F.sum("n_dropped")).first()[0] == 0
    kept = drop_shared_lines(docs.union(spark.createDataFrame([(3, MENU)], docs.schema)))
    assert sorted(map(tuple, kept.select("doc_id", "text").collect())) == [(1, "a"), (1, "b"), (1, "b"), (2, ""), (3, MENU)]


def test_long_text_with_a_line_repeated_many_times(spark):
    lines = [MENU if i % 2 else f"line {i}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, MENU), (3, MENU)], "doc_id long, text string")
    row = _digest(drop_shared_lines(docs)).filter("doc_id = 1").first()
    assert tuple(row) == (1, 100_000, 50_000, hashlib.sha256("\n".join(lines[::2]).encode()).hexdigest())


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark).limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = drop_shared_lines(documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
