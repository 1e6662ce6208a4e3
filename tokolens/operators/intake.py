"""Checks of incoming scrapes: which rows are faulty or repeated, and which are passed on."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.functions.stats import flag
from tokolens.sources.tables import SNAPSHOTS_SCHEMA

COUNTER_GLITCH = 2**31 - 1  # shown by the scraper when it misreads a counter
FAULTS = ["bad_price", "bad_counter", "bad_time"]


def _faults() -> dict[str, Column]:
    counter = F.col("sold_historical")
    good_price = flag((F.col("price") > 0) & (F.col("price") < inf))
    return {
        "bad_price": ~good_price,
        "bad_counter": counter.isNull() | flag((counter < 0) | (counter == COUNTER_GLITCH) | (F.col("sold") < 0)),
        "bad_time": flag(F.col("ingested_at") < F.col("scraper_timestamp")),
    }


def checked_scrapes(snapshots: DataFrame) -> DataFrame:
    """Each distinct scrape with its faults and its number of ``copies``."""
    return snapshots.groupBy(*SNAPSHOTS_SCHEMA.names).agg(F.count(F.lit(1)).alias("copies")).withColumns(_faults())


def accepted_scrapes(checked: DataFrame) -> DataFrame:
    """Scrapes without faults, each once."""
    return checked.filter(~(F.col("bad_price") | F.col("bad_counter") | F.col("bad_time"))).select(*SNAPSHOTS_SCHEMA.names)


def quarantined_scrapes(checked: DataFrame, copies_at_once: int = 10_000) -> DataFrame:
    """All rows with a fault, and all repeats of a row but the first, with a flag for each reason.

    A row with very many copies is written out by many tasks.
    """
    faulty = F.col("bad_price") | F.col("bad_counter") | F.col("bad_time")
    rows = checked.filter(faulty | (F.col("copies") > 1)).withColumn("first", F.when(faulty, 1).otherwise(2).cast("bigint"))
    begins = F.sequence("first", "copies", F.lit(copies_at_once).cast("bigint"))
    rows = rows.withColumn("begin", F.explode(begins)).repartition("item_id", "begin")
    copies = F.sequence("begin", F.least(F.col("begin") + copies_at_once - 1, F.col("copies")))
    rows = rows.withColumn("number", F.explode(copies))
    return rows.select(*SNAPSHOTS_SCHEMA.names, *FAULTS, (F.col("number") > 1).alias("is_repeat"))
