"""Small input tables built inside tests (all values are made up for the tests)."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tokolens.sources.tables import LISTING_HISTORY_SCHEMA, SHOPS_SCHEMA, SNAPSHOTS_SCHEMA


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def snapshots(spark: SparkSession, rows: list[dict]):
    cols = [f.name for f in SNAPSHOTS_SCHEMA.fields]
    defaults = {"parent_name": "P", "sub_name": "S", "sub_sub_name": "SS", "ingested_at": None}
    data = []
    for r in rows:
        full = {**defaults, **r}
        if full["ingested_at"] is None:
            full["ingested_at"] = full["scraper_timestamp"]
        data.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(data, SNAPSHOTS_SCHEMA)


def history(spark: SparkSession, rows: list[dict]):
    cols = [f.name for f in LISTING_HISTORY_SCHEMA.fields]
    defaults = {"parent_name": "P", "sub_name": "S", "sub_sub_name": "SS", "name": "title"}
    return spark.createDataFrame([tuple({**defaults, **r}[c] for c in cols) for r in rows], LISTING_HISTORY_SCHEMA)


def shops(spark: SparkSession, rows: list[dict]):
    cols = [f.name for f in SHOPS_SCHEMA.fields]
    defaults = {"username": "u", "name": "N", "provinsi": "Prov", "kabupaten": "Kab", "kecamatan": "Kec", "tipe_toko": "regular"}
    return spark.createDataFrame([tuple({**defaults, **r}[c] for c in cols) for r in rows], SHOPS_SCHEMA)
