"""Streams count every scrape, however late or wrongly dated (all scrapes are made up for the tests)."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import snapshots, ts
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows
from tokolens.operators.sales import clean_snapshots, monthly_rollup
from tokolens.operators.sql import reference_sql
from tokolens.plans.upsert import RollupTable
from tokolens.sources import read_snapshots
from tokolens.streaming import jobs
from tokolens.streaming.alerts import DAY, decided_pauses, silent_listing_alerts_stream
from tokolens.streaming.changelog import BatchTable


def scrape(time, item=1, shop=1, **more):
    return {"scraper_timestamp": ts(time), "item_id": item, "shop_id": shop, "price": 10.0, "sold": 1, "sold_historical": 5, **more}


# One scrape is dated years ahead; those after it are up to 200 days late.
BATCHES = [
    [scrape("2020-09-30 23:50:00"), scrape("2020-09-30 23:50:00"), scrape("2030-01-01 00:00:00", price=12.0)],
    [scrape("2020-10-01 00:45:00", item=2), scrape("2020-09-30 23:10:00", item=3, price=30.0), scrape("2020-10-01 05:00:00", shop=2)],
    [scrape("2020-03-14 10:00:00", price=7.0), scrape("2020-10-01 00:20:00", sold_historical=9, price=20.0)],
]


@pytest.fixture
def run(spark, tmp_path):
    def stream(job):
        for n, rows in enumerate(BATCHES):  # the job stops after each batch and restarts
            snapshots(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"landing/part={n}"))
            found = job(spark, str(tmp_path / "landing/*"), str(tmp_path / "state"))
        return found

    return stream


def text_rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*[F.col(c).cast("string") for c in columns]).collect())


def test_rollup_equals_batch_job(spark, run):
    whole = snapshots(spark, [row for rows in BATCHES for row in rows])
    assert_same_rows(run(jobs.monthly_rollup_stream).toPandas(), monthly_rollup(clean_snapshots(whole)).toPandas())


def test_hourly_volume(run):
    assert text_rows(run(jobs.hourly_scrape_volume_stream), "window_start", "n_rows", "n_items", "n_shops") == [
        ("2020-03-14 10:00:00", "1", "1", "1"),
        ("2020-09-30 23:00:00", "3", "2", "1"),
        ("2020-10-01 00:00:00", "2", "2", "1"),
        ("2020-10-01 05:00:00", "1", "1", "1"),
        ("2030-01-01 00:00:00", "1", "1", "1"),
    ]


def test_late_scrape_merges_sessions_across_midnight(run):
    assert text_rows(run(jobs.crawl_sessions_stream), "shop_id", "session_start", "session_end", "n_rows", "n_items") == [
        ("1", "2020-03-14 10:00:00", "2020-03-14 10:30:00", "1", "1"),
        ("1", "2020-09-30 23:10:00", "2020-09-30 23:40:00", "1", "1"),
        ("1", "2020-09-30 23:50:00", "2020-10-01 01:15:00", "4", "2"),
        ("1", "2030-01-01 00:00:00", "2030-01-01 00:30:00", "1", "1"),
        ("2", "2020-10-01 05:00:00", "2020-10-01 05:30:00", "1", "1"),
    ]


def test_latest_state(run):
    assert text_rows(run(jobs.latest_listing_state_stream), "item_id", "scraper_timestamp", "price") == [
        ("1", "2030-01-01 00:00:00", "12.0"),
        ("2", "2020-10-01 00:45:00", "10.0"),
        ("3", "2020-09-30 23:10:00", "30.0"),
    ]


def test_replayed_and_compacted_batches_count_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), compact_every=2)
    for batch in [0, 1, 1, 2, 3, 4, 2, 4, 5]:
        table.write_batch(spark.createDataFrame([(batch % 2, 1)], "k int, n long"), batch)
    assert text_rows(table.current(), "k", "n") == [("0", "3"), ("1", "3")]
    assert any(name.startswith("base=") for name in table.store.folders(str(tmp_path)))


def test_upsert_equals_batch_job_and_can_be_repeated(spark, tmp_path):
    whole = read_snapshots(spark, sf_dir("odd"))
    table = RollupTable(spark, str(tmp_path))
    quarter = F.quarter("ingested_at") + 10 * F.year("ingested_at")
    numbers = sorted(row[0] for row in whole.select(quarter).distinct().collect())
    for number in [*numbers, numbers[-1]]:
        table.apply_batch(whole.filter(quarter == number), number)
    assert_same_rows(table.current().toPandas(), monthly_rollup(clean_snapshots(whole)).toPandas())


def test_many_batches_at_once_store_what_single_ones_do(spark, tmp_path):
    whole = read_snapshots(spark, sf_dir("sf0.001")).filter("scraper_timestamp < '2020-01-01'")
    numbered = whole.withColumn("batch", F.month("ingested_at") + 12 * F.year("ingested_at").cast("long"))
    numbers = sorted(row[0] for row in numbered.select("batch").distinct().collect())
    once, singly = RollupTable(spark, str(tmp_path / "once")), RollupTable(spark, str(tmp_path / "singly"))
    for _ in range(2):
        once.apply_batches(numbered, numbers[-1])
    for number in numbers:
        singly.apply_batch(numbered.filter(F.col("batch") == number), number)
    stored = [spark.read.parquet(*table.rollup._parts()).toPandas() for table in (once, singly)]
    assert stored[0]["batch"].nunique() == len(numbers)
    assert_same_rows(*stored)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silent_listings_equal_batch_sql(spark, tmp_path, scale):
    whole = read_snapshots(spark, sf_dir(scale))
    if scale == "odd":
        whole = whole.filter("shop_id % 5 = 0")
    third = F.ntile(3).over(Window.orderBy("ingested_at"))
    whole = whole.withColumn("part", third)
    for part in (1, 2, 3):  # the job stops after each part and restarts
        whole.filter(F.col("part") == part).drop("part").write.parquet(str(tmp_path / f"landing/part={part}"))
        found = silent_listing_alerts_stream(spark, str(tmp_path / "landing/*"), str(tmp_path / "state"))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("snapshots", whole.drop("part").toArrow())
    assert found.count() > 0
    assert_same_rows(found.toPandas(), con.sql(reference_sql("silent_listing_alerts")).df())


def test_pauses_are_decided_once():
    times = np.array([0, 10, 55, 101, 300]) * DAY  # 10 to 55 is exactly as long as allowed
    silent, undecided = decided_pauses(times, 45 * DAY, 146 * DAY)
    assert (silent // DAY).tolist() == [55, 101] and (undecided // DAY).tolist() == [300]
    silent, undecided = decided_pauses(times[2:], 45 * DAY, 99 * DAY)
    assert not len(silent) and len(undecided) == 3


def test_only_undecided_scrapes_stay_between_batches(spark, tmp_path):
    days = F.make_dt_interval(F.col("id") % 2 * 100)
    rows = spark.range(60_000).select(F.col("id").alias("item_id"), (F.lit(ts("2020-01-01 00:00:00")) + days).alias("scraper_timestamp"))
    whole = snapshots(spark, []).unionByName(rows.withColumn("shop_id", F.lit(1).cast("long")), allowMissingColumns=True)
    plans = []
    for part in range(2):  # the second part repeats the first
        whole.write.parquet(str(tmp_path / f"landing/part={part}"))
        found = silent_listing_alerts_stream(spark, str(tmp_path / "landing/*"), str(tmp_path / "state"))
        plans.append(found.agg(F.count("*"), F.countDistinct("item_id"), F.max("last_seen")).first())
    assert [tuple(p)[:2] for p in plans] == [(30_000, 30_000)] * 2
    kept = sorted((tmp_path / "state/pauses").glob("judged=*/attempt-0"))
    assert len(kept) == 2 and spark.read.parquet(str(kept[-1])).filter("size(undecided) > 0").count() == 30_000
