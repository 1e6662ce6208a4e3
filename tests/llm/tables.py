"""The documents that several tests search, and results of a DuckDB statement over the same rows."""

import duckdb

from tests.conftest import sf_dir
from tests.helpers import assert_same_rows
from tokolens.llm.sql import reference_sql


def documents(spark, scale="sf0.001"):
    return spark.read.parquet(f"{sf_dir(scale)}/documents.parquet")


def assert_equals_sql(result, name, **tables):
    """``result`` has the rows of the statement ``name`` over the given DataFrames."""
    con = duckdb.connect()
    for table, rows in tables.items():
        con.register(table, rows.toArrow())
    assert_same_rows(result.toPandas(), con.sql(reference_sql(name)).df())
