"""What moves between tasks, and how much a task gets (all rows are made up for the tests)."""

import re

from pyspark.sql import functions as F

from tokolens.operators.gap_model import with_features
from tokolens.operators.market import market_totals
from tokolens.operators.sales import clean_snapshots, monthly_median_price, monthly_rollup
from tokolens.operators.sweep import directory_limit_sweep
from tokolens.plans.job import DirectoryJob
from tokolens.plans.stages import StageStore
from tokolens.plans.upsert import with_touching_batches
from tokolens.session import TASK_INPUT, prepare
from tokolens.sources.tables import SNAPSHOTS_SCHEMA


def _exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", df._jdf.queryExecution().executedPlan().toString())


def test_tasks_stay_small_unless_the_session_says_otherwise(spark):
    key, size = TASK_INPUT
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        assert prepare(spark).conf.get(key) == size
        spark.conf.set(key, "8m")
        assert prepare(spark).conf.get(key) == "8m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_listing_months_stay_where_they_are_to_meet_their_peers(spark):
    side = "struct<month int, recent long, counter long, at timestamp, category struct<parent_name string>>"
    rows = spark.range(5).select(F.col("id").cast("int").alias("month"), *[F.lit(None).cast(side).alias(c) for c in ("before", "after")])
    peers = spark.range(5).select(F.struct(F.lit("P").alias("parent_name")).alias("category"), F.col("id").cast("int").alias("month"), F.lit(1.0).alias("log_peers"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not _exchanges(with_features(rows, peers))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_market_totals_move_listings_once(spark):
    sales = spark.createDataFrame([], "shop_id long, item_id long, parent_name string, sub_name string, sub_sub_name string, "
                                  "yearmonth string, m_sold_adj_final double, omset double")
    sales = sales.unionByName(sales.sample(0.5))
    shops = spark.range(3).select(F.col("id").alias("shop_id"), F.lit("Prov").alias("provinsi"))
    assert sum("item_id" in keys for keys in _exchanges(market_totals(sales, shops))) == 1


def test_limit_sweep_copies_no_listings_to_every_task(spark, tmp_path):
    sales = spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0)], "shop_id long, item_id long, omset double")
    limits = spark.createDataFrame([(1, 1, 0.5, 9), (1, 2, 2.5, 9)], "shop_id long, item_id long, variance double, c_yearmonth long")
    limits.write.parquet(str(tmp_path / "limits"))
    found = directory_limit_sweep(sales, spark.read.parquet(str(tmp_path / "limits")), [1.0, 3.0], [5])
    copied = re.findall(r"BroadcastHashJoin \[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert not [keys for keys in copied if "item_id" in keys]
    assert {(r.max_variance, r.n_items, r.turnover) for r in found.collect()} == {(1.0, 1, 5.0), (3.0, 2, 12.0)}


def test_a_listings_rows_move_once_between_roll_up_and_growth(spark):
    rollup = spark.createDataFrame([], "shop_id long, item_id long, yearmonth string, parent_name string, sub_name string, sub_sub_name string, "
                                   "sold30_adj long, sold_adj long, scraper_timestamp timestamp, price double")
    job = DirectoryJob(spark, store=StageStore.new_run(spark, "moves"))
    job._built["monthly_rollup"] = rollup.unionByName(rollup.sample(0.5))
    assert len(_exchanges(job._build_sales_growth())) == 1 and job.store.written == []


def test_scrapes_move_once_to_their_roll_up(spark):
    scrapes = spark.createDataFrame([], SNAPSHOTS_SCHEMA).withColumn("batch", F.lit(1).cast("long"))
    scrapes = scrapes.unionByName(scrapes.sample(0.5))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        so_far = with_touching_batches(clean_snapshots(scrapes), scrapes)
        rows = monthly_rollup(so_far.withColumn("yearmonth", F.concat_ws("/", "yearmonth", "as_of")))
        assert len(_exchanges(rows)) == 2  # the scrapes, and the listings that a batch touches
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_medians_of_listing_months_need_no_map_of_counts(spark):
    prices = {1: [4.0, None, 1.0, 10.0, 2.0], 2: [None], 3: [5.0, 5.0, 7.0], 4: [float("inf"), 3.0, 1.0]}
    rows = [(7, item, "202001", p) for item, own in prices.items() for p in own]
    clean = spark.createDataFrame(rows, "shop_id long, item_id long, yearmonth string, price double")
    for c, kind in {**dict.fromkeys(["parent_name", "sub_name", "sub_sub_name"], "string"), "sold": "long", "pre_sold_adj": "long", "scraper_timestamp": "timestamp"}.items():
        clean = clean.withColumn(c, F.lit(None).cast(kind))
    for found, column in (monthly_median_price(clean), "price_agg"), (monthly_rollup(clean), "price"):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "percentile" not in plan and len(_exchanges(found)) == 1
        assert {r.item_id: r[column] for r in found.collect()} == {1: 3.0, 2: None, 3: 5.0, 4: 3.0}
