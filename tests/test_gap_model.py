"""The learned outage-month estimate, measured on an ordinary month that is hidden like the outage month."""

import numpy as np
from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import sf_dir
from tokolens.config import JobConfig
from tokolens.operators.gap_model import FULL_COUNTER, gap_month_sales_model
from tokolens.plans.job import DirectoryJob
from tokolens.plans.stages import StageStore
from tokolens.sources import read_snapshots

HIDDEN = JobConfig(gap_month="202004", donor_month="202005", gap_timestamp="2020-04-15 12:00:00")
KEY = ["shop_id", "item_id"]


def estimates(spark, snapshots, config):
    job = DirectoryJob(spark, snapshots, config=config, store=StageStore.new_run(spark, "gap"))
    return job, gap_month_sales_model(job.monthly_rollup, job.prorate_sales, job.impute_gap_sales, config)


def test_beats_the_neighbour_mean_on_a_hidden_month(spark):
    scrapes = read_snapshots(spark, sf_dir("sf0.01"))
    whole = DirectoryJob(spark, scrapes, store=StageStore.new_run(spark, "whole"))
    truth = whole.prorate_sales.filter("yearmonth = '202004'").groupBy(*KEY).agg(F.max("m_sold_adj").alias("truth"))
    job, found = estimates(spark, scrapes.filter(F.date_format("scraper_timestamp", "yyyyMM") != "202004"), HIDDEN)
    assert found.count() == found.select(*KEY).distinct().count()
    around = job.prorate_sales.filter("yearmonth in ('202003', '202005')").groupBy(*KEY, "yearmonth").agg(F.max("m_sold_adj").alias("u"))
    mean = around.groupBy(*KEY).agg(F.avg(F.log1p(F.greatest("u", F.lit(0.0)))).alias("mean"), F.count("u").alias("n")).filter("n = 2")
    rows = found.join(truth, KEY).join(mean, KEY).filter("truth >= 0").toPandas()
    assert len(rows) > 500
    actual = np.log1p(rows.truth)
    error = (np.log1p(rows.predicted_units) - actual).abs().median()
    plain = (rows["mean"] - actual).abs().median()
    assert error < plain / 2


def test_listings_on_sale_around_the_month(spark):
    def scrapes(item, months, counter=None):
        return [
            {"shop_id": 1, "item_id": item, "scraper_timestamp": b.ts(f"2020-{m:02}-10 12:00:00"), "price": 5.0, "sold": 10,
             "sold_historical": counter or 100 + 10 * m}
            for m in months
        ]

    rows = scrapes(1, range(1, 13)) + scrapes(2, [7]) + scrapes(3, [9]) + scrapes(4, [3, 11]) + scrapes(5, [3, 4]) + scrapes(6, [10])
    rows += scrapes(7, [7, 9], FULL_COUNTER)
    _, found = estimates(spark, b.snapshots(spark, rows), JobConfig())
    found = {r.item_id: r for r in found.collect()}
    assert set(found) == {1, 2, 3, 4, 7}
    assert all(8 <= r.predicted_units <= 12 for r in found.values())
    assert found[7].sold_between is None and found[2].sold_after is None and found[2].sold_before == 10


def test_empty_input(spark):
    assert estimates(spark, b.snapshots(spark, []), JobConfig())[1].count() == 0
