"""Declared schemas of the scraper tables and a reader that enforces them.

Parquet readers silently return NULL for a declared column that a file lacks, and Spark casts
some types on read. A job that sizes shops by revenue must not run on such data, so ``read_typed``
checks the files' own schema first and fails on any column that is missing or of another type.
Every file is checked for missing columns; a file with another type fails when it is read. That check
opens each file, so it belongs to ingestion (``tokolens.plans.ingest.ingest_tables``), which writes tables
whose files all have the declared columns. The readers of single tables (``read_snapshots`` and the
others), which every job uses, only compare the table's schema.
Only lossless widenings (int to bigint, float to double) are accepted; the values are then cast to
the declared type inside the scan's projection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOTS_SCHEMA = StructType(
    [
        StructField("shop_id", LongType()),
        StructField("item_id", LongType()),
        StructField("parent_name", StringType()),
        StructField("sub_name", StringType()),
        StructField("sub_sub_name", StringType()),
        StructField("scraper_timestamp", TimestampType()),
        StructField("price", DoubleType()),
        StructField("sold", LongType()),
        StructField("sold_historical", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)

LISTING_HISTORY_SCHEMA = StructType(
    [
        StructField("shop_id", LongType()),
        StructField("item_id", LongType()),
        StructField("parent_name", StringType()),
        StructField("sub_name", StringType()),
        StructField("sub_sub_name", StringType()),
        StructField("name", StringType()),
        StructField("scraper_timestamp", TimestampType()),
    ]
)

SHOPS_SCHEMA = StructType(
    [
        StructField("shop_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("provinsi", StringType()),
        StructField("kabupaten", StringType()),
        StructField("kecamatan", StringType()),
        StructField("tipe_toko", StringType()),
    ]
)

_WIDENINGS: dict[type, tuple[type, ...]] = {
    LongType: (LongType, IntegerType, ShortType, ByteType),
    DoubleType: (DoubleType, FloatType, IntegerType, ShortType, ByteType),
}


class SchemaMismatchError(ValueError):
    """A table's files do not hold the declared columns with compatible types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _compatible(declared: DataType, found: DataType) -> bool:
    allowed = _WIDENINGS.get(type(declared), (type(declared),))
    return isinstance(found, allowed)


def _files_lacking(spark: SparkSession, files: list[str], columns: list[str]) -> DataFrame:
    """Rows (file, column) for the columns that a file does not have; footers are read in parallel."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lacking = []
            for file in batch["file"]:
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    found = {name.lower() for name in pq.read_schema(source).names}
                lacking += [(file, column) for column in columns if column.lower() not in found]
            yield pd.DataFrame(lacking, columns=["file", "column"])

    tasks = min(len(files), 1000)
    return spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks).mapInPandas(run, "file string, column string")


def read_typed(spark: SparkSession, path: str, schema: StructType, every_file: bool = True) -> DataFrame:
    """Read Parquet at ``path`` as exactly the columns of ``schema``; fail on a missing or mistyped column.

    Without ``every_file`` the schema of the table stands for all its files, as is right for a table that one
    job wrote.
    """
    raw = spark.read.parquet(path)
    found = {f.name: f.dataType for f in raw.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(
                f"{field.name}: found {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    files = raw.inputFiles() if every_file else []
    if len(files) > 1:  # the schema above is that of one file
        lacking = _files_lacking(spark, files, schema.names).take(10)
        if lacking:
            raise SchemaMismatchError("; ".join(f"{row.file}: {row.column}: missing" for row in lacking))
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_typed(spark, table_path(base_dir, "snapshots"), SNAPSHOTS_SCHEMA, every_file=False)


def read_listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_typed(spark, table_path(base_dir, "listing_history"), LISTING_HISTORY_SCHEMA, every_file=False)


def read_reseller_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrapes of resellers' listings, which have the columns of the listing history."""
    return read_typed(spark, table_path(base_dir, "reseller_listings"), LISTING_HISTORY_SCHEMA, every_file=False)


def read_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_typed(spark, table_path(base_dir, "shops"), SHOPS_SCHEMA, every_file=False)
