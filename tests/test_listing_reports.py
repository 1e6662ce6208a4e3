"""Reports on listings and prices against independently written DuckDB statements, and on small made-up tables."""

import itertools
import math
from dataclasses import replace
from statistics import median

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows
from tokolens.config import DEFAULT
from tokolens.operators import approx, confidence, forecast, intake, lifetimes, prices, titles
from tokolens.operators.directory import SIZE_CLASSES
from tokolens.operators.sql import reference_sql
from tokolens.plans import ingest
from tokolens.plans import queries as q
from tokolens.sources import read_snapshots

JOBS = {
    "title_at_scrape": q.title_at_scrape,
    "live_listings_by_day": q.live_listings_by_day,
    "listing_survival_curve": q.listing_survival_curve,
    "matched_price_index": q.matched_price_index,
    "market_totals": q.market_totals,
    "snapshot_quarantine_build": ingest.snapshot_quarantine_build,
}


def exact(name, base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("snapshots", "listing_history", "shops"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    return con.sql(reference_sql(name)).df()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_equals_sql(spark, name, scale):
    result = JOBS[name](spark, sf_dir(scale)).toPandas()
    assert len(result)
    assert_same_rows(result, exact(name, sf_dir(scale)))


def test_distinct_listings_of_every_span(spark):
    result = q.distinct_listings_any_period(spark, sf_dir("sf0.1")).toPandas()
    both = result.merge(exact("distinct_listings_any_period", sf_dir("sf0.1")), on=["parent_name", "from_month", "to_month"], how="outer")
    assert both.notna().drop(columns="parent_name").all(axis=None)
    error = (both["n_listings_x"] - both["n_listings_y"]).abs()
    assert (error <= (0.05 * both["n_listings_y"]).clip(lower=2)).all()


def scrapes(spark, *rows):
    names = ["shop_id", "item_id", "scraper_timestamp", "price", "sold", "sold_historical"]
    return b.snapshots(spark, [dict(zip(names, (s, i, b.ts(t), p, 1, 10))) for s, i, t, p in rows])


def test_titles_at_the_same_time_and_later_ones(spark):
    snaps = scrapes(spark, (1, 1, "2020-01-05", 1.0), (1, 1, "2020-01-05", 1.0), (1, 1, "2020-01-01", None), (2, 1, "2020-01-09", 1.0))
    names = [("2020-01-05", "b"), ("2020-01-05", "B"), ("2020-01-04", "a"), ("2020-01-05", "  "), ("2020-01-05", None), ("2020-01-06", "c")]
    history = b.history(spark, [{"shop_id": 1, "item_id": 1, "name": n, "scraper_timestamp": b.ts(t)} for t, n in names] * 2)
    found = titles.title_at_scrape(snaps, history).select("shop_id", F.to_date("scraper_timestamp").cast("string"), "title").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, "2020-01-05", "B")] * 2 + [(1, "2020-01-01", None), (2, "2020-01-09", None)]))


def cheapest_split(values):
    """Every way to split ``values`` into runs of three or more, by brute force."""
    n, found = len(values), []
    for runs in range(1, n // 3 + 1):
        for cuts in itertools.combinations(range(3, n - 2), runs - 1):
            starts = [0, *cuts]
            parts = [values[a:e] for a, e in zip(starts, [*cuts, n])]
            if min(map(len, parts)) >= 3:
                cost = runs - 1 + sum(abs(math.log(v / median(part))) for part in parts for v in part)
                found.append((cost, runs, starts))
    least = min(found)[0]
    return min((runs, starts) for cost, runs, starts in found if cost <= least + 1e-9)[1]


def test_price_runs_equal_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(300):
        size = int(draw.integers(3, 15))
        values = (100 * draw.choice([1, 1.1, 2, 3, 9], size)).tolist() if draw.random() < 0.5 else np.repeat(draw.choice([1.0, 2, 4, 8], 5), 3)[:size].tolist()
        assert [start for start, _ in prices.price_runs(values)] == cheapest_split(values), values


def test_price_shifts(spark):
    days = [f"2020-01-{d:02d}" for d in range(1, 11)]
    levels = [100.0, 100.0, 1.0, 100.0, 104.0, 300.0, 300.0, 310.0, 300.0, 300.0]
    rows = [(1, 1, d, p) for d, p in zip(days, levels)] + [(1, 2, d, 5.0) for d in days] + [(2, 1, d, p) for d, p in zip(days, levels[3:8])]
    snaps = scrapes(spark, *rows, *rows, (1, 1, "2020-01-02", None), (1, 1, "2020-01-02", 0.0))
    found = prices.price_level_shifts(snaps).withColumn("shifted_at", F.to_date("shifted_at").cast("string")).collect()
    assert [tuple(row) for row in found] == [(1, 1, "2020-01-06", 100.0, 300.0, 5)]


@pytest.mark.parametrize("part_size", [100_000, 7])
def test_turnover_bounds(spark, part_size):
    rows = [(1, i, 10.0 * (i % 7 + 1)) for i in range(40)] + [(2, 1, 500.0), (3, 1, 1.0), (3, 2, 1000.0), (4, 1, None)]
    sales = spark.createDataFrame(rows, "shop_id long, item_id long, omset double")
    listings = confidence.listing_turnovers(sales, part_size)
    found = {r.shop_id: r for r in confidence.turnover_confidence(listings).collect()}
    again = {r.shop_id: r for r in confidence.turnover_confidence(listings.orderBy(F.desc("item_id"))).collect()}
    assert found == again and len(found) == 4
    draws = np.random.default_rng(5)
    for shop in (1, 2, 3):
        own = np.array([x for s, _, x in rows if s == shop])
        totals = draws.poisson(1, (200_000, len(own))) @ own
        low, high = found[shop].turnover_low, found[shop].turnover_high
        assert (totals < low).mean() <= 0.045 and (totals <= low).mean() >= 0.005
        assert (totals < high).mean() <= 0.995 and (totals <= high).mean() >= 0.955
        assert (found[shop].n_items, found[shop].annual_turnover) == (len(own), own.sum())
    assert found[4].annual_turnover is None


def test_weights_follow_the_distribution():
    weights = confidence.listing_weights(np.arange(1000, dtype=np.int64), 1000)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.01
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.15


def test_quarantine_keeps_every_row_once(spark):
    snaps = b.snapshots(spark, [
        {"shop_id": 1, "item_id": 1, "scraper_timestamp": b.ts("2020-01-05"), "price": p, "sold": s, "sold_historical": h}
        for p, s, h in [(5.0, 1, 9)] * 25 + [(float("nan"), 1, 9), (float("inf"), 1, 9), (None, None, None), (1.0, -1, 5), (1.0, None, 2**31 - 1)] * 2
    ])
    checked = intake.checked_scrapes(snaps)
    accepted, rest = intake.accepted_scrapes(checked), intake.quarantined_scrapes(checked, copies_at_once=4)
    assert accepted.count() == 1 and rest.count() == 34
    assert rest.filter("is_repeat").count() == 24 + 5
    both = accepted.union(rest.select(accepted.columns))
    assert both.exceptAll(snaps).count() == snaps.exceptAll(both).count() == 0


def test_sweep_equals_separate_runs(spark):
    base = sf_dir("sf0.01")
    rows = {(r.max_variance, r.min_months): r for r in q.directory_limit_sweep(spark, base).collect()}
    assert len(rows) == 24
    for variance, months in ((3.25, 5), (1.0, 8), (5.0, 3), (2.0, 6)):
        config = replace(DEFAULT, max_item_variance=variance, min_item_months=months)
        shops = q.directory_job(spark, base, config=config).classify_shop_size.toPandas()
        row = rows[variance, months]
        assert (row.n_shops, row.n_items) == (len(shops), shops["num_item"].sum())
        assert row.turnover == pytest.approx(shops["annual_turnover"].sum())
        assert [row[f"n_{c}"] for c in SIZE_CLASSES] == [(shops["umkm"] == c).sum() for c in SIZE_CLASSES]


def test_forecast_beats_the_latest_month(spark):
    found = q.shop_revenue_forecast(spark, sf_dir("sf0.1")).toPandas()
    revenues = forecast.listing_month_revenue(read_snapshots(spark, sf_dir("sf0.1")))
    latest = revenues.filter("yearmonth = '202012'").groupBy("shop_id").agg(F.sum("revenue").alias("latest")).toPandas()
    test = found[(found["yearmonth"] == "202101") & (found["actual_revenue"] > 0)].merge(latest, on="shop_id")
    errors = {c: (np.log1p(test[c]) - np.log1p(test["actual_revenue"])).abs().mean() for c in ("forecast_revenue", "latest")}
    assert len(test) > 50 and errors["forecast_revenue"] <= 0.9 * errors["latest"]
    assert (found["forecast_revenue"] >= 0).all()


def test_forecast_by_hand(spark):
    rows = [(1, 1, "202009", 10.0), (1, 1, "202010", 30.0), (1, 1, "202012", 20.0), (1, 2, "202012", 7.0), (1, 2, "202101", 9.0), (2, 1, "202011", 5.0)]
    revenues = spark.createDataFrame(rows, "shop_id long, item_id long, yearmonth string, revenue double")
    found = forecast.shop_revenue_forecast(revenues, ["202101"]).collect()
    assert [tuple(row) for row in found] == [(1, "202101", 20.0 * 3 / 4 + 7.0, 9.0)]
    assert forecast.months_before("202010", 3) == ["202009", "202007", "202006"]


def test_empty_tables(spark):
    snaps = scrapes(spark, (1, 1, "2020-01-05", 1.0)).limit(0)
    lives = lifetimes.listing_lives(snaps)
    medians = spark.createDataFrame([], "shop_id long, item_id long, yearmonth string, price_agg double")
    summaries = approx.monthly_listing_summaries(snaps)
    for found in (
        lifetimes.live_listings_by_day(lives),
        lifetimes.listing_survival_curve(lives),
        prices.matched_price_index(medians, lives),
        prices.price_level_shifts(snaps),
        approx.distinct_listings_any_period(summaries),
    ):
        assert found.count() == 0
