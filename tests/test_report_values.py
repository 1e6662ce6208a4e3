"""Every column of the reports, on small tables with results worked out by hand (all values are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tokolens.operators import approx, audits, market


def values(df):
    """Rows as tuples in a fixed order: times as UTC text, fractions to six places."""
    columns = [F.col(c).cast("string").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select(*columns).collect()]
    return sorted(rows, key=str)


def expect(df, *rows):
    assert values(df) == sorted(rows, key=str)


NEW_YEAR, FEB_10, FEB_11, FEB_20, MARCH = (
    "2019-12-31 23:30:00", "2020-02-10 12:00:00", "2020-02-11 12:00:00", "2020-02-20 00:00:00", "2020-03-01 00:00:00"
)


@pytest.fixture(scope="module")
def scrapes(spark):
    rows = [
        (1, 10, NEW_YEAR, "2020-01-02 00:00:00", 100.0, 5, 50),
        (1, 10, FEB_10, FEB_10, 150.0, 5, 40),
        (1, 10, FEB_20, FEB_20, None, None, None),
        (2, 10, FEB_11, "2020-02-11 13:00:00", 80.0, 0, 60),
        (2, 20, MARCH, MARCH, 80.0, 0, 0),
    ]
    names = ["shop_id", "item_id", "scraper_timestamp", "ingested_at", "price", "sold", "sold_historical"]
    return b.snapshots(spark, [dict(zip(names, (s, i, b.ts(t), b.ts(g), *rest))) for s, i, t, g, *rest in rows])


def test_calendar_fields(scrapes):
    expect(
        audits.snapshot_calendar_fields(scrapes),
        (1, 10, NEW_YEAR, "201912", 31, 30, 31, 30, "Dec 2019"),
        (1, 10, FEB_10, "202002", 10, 9, 29, 31, "Feb 2020"),
        (1, 10, FEB_20, "202002", 20, 19, 29, 31, "Feb 2020"),
        (2, 10, FEB_11, "202002", 11, 10, 29, 31, "Feb 2020"),
        (2, 20, MARCH, "202003", 1, 0, 31, 29, "Mar 2020"),
    )


def test_coverage(scrapes):
    expect(
        audits.scrape_coverage_by_month(scrapes),
        ("201912", 1, 1, 1, 1, 1.0), ("202002", 3, 1, 2, 2, 0.666667), ("202003", 1, 1, 1, 0, 0.0),
    )


def test_events(scrapes):
    expect(audits.counter_reset_events(scrapes.union(scrapes)), (1, 10, FEB_10, 50, 40, 10))
    expect(audits.price_change_events(scrapes.union(scrapes)), (1, 10, FEB_10, 100.0, 150.0, 50.0))


def test_shops_and_listings(spark, scrapes):
    expect(audits.shops_without_profile(scrapes, b.shops(spark, [{"shop_id": 1}])), (2, 2, 2, FEB_11, MARCH))
    expect(audits.item_id_shared_by_shops(scrapes), (10, 1, 3, NEW_YEAR, FEB_20), (10, 2, 1, FEB_11, FEB_11))
    expect(
        audits.listing_lifespan(scrapes),
        (1, 10, NEW_YEAR, FEB_20, 2, 1, 3), (2, 10, FEB_11, FEB_11, 1, 1, 1), (2, 20, MARCH, MARCH, 1, 1, 1),
    )


def test_late_arrivals(scrapes):
    report = audits.late_arrival_report(scrapes).withColumn("ingest_date", F.col("ingest_date").cast("string"))
    expect(
        report,
        ("2020-01-02", 1, 1, 24.5, 1), ("2020-02-10", 1, 0, 0.0, 0), ("2020-02-11", 1, 0, 1.0, 0),
        ("2020-02-20", 1, 0, 0.0, 0), ("2020-03-01", 1, 0, 0.0, 0),
    )


def test_titles_and_profiles(spark):
    seen = [(1, "a", FEB_10), (1, "a", MARCH), (1, "A", FEB_20), (1, None, FEB_20), (2, "a", FEB_10)]
    titles = b.history(spark, [{"shop_id": s, "item_id": 10, "name": n, "scraper_timestamp": b.ts(t)} for s, n, t in seen])
    expect(
        audits.listing_title_changes(titles),
        (1, 10, "a", FEB_10, MARCH, 2, 2), (1, 10, "A", FEB_20, FEB_20, 1, 2), (2, 10, "a", FEB_10, FEB_10, 1, 1),
    )
    profiles = [{"shop_id": 1}] * 2 + [{"shop_id": 2}] * 2 + [{"shop_id": 2, "kabupaten": None}, {"shop_id": 3}]
    expect(audits.shop_profile_conflicts(b.shops(spark, profiles)), (1, 2, 1, False), (2, 3, 2, True))


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1, 10, "A", "202001", 2.0, 20.0), (1, 11, "A", "202001", 3.0, 30.0), (2, 10, "A", "202002", 1.0, 10.0),
        (2, 20, None, "202001", 4.0, 40.0), (1, 10, "A", "202101", 9.0, 90.0),
    ]
    schema = "shop_id long, item_id long, parent_name string, yearmonth string, m_sold_adj_final double, omset double"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'S' AS sub_name", "'SS' AS sub_sub_name", "concat('month ', yearmonth) AS year_month"
    )


def test_category_reports(sales):
    expect(
        market.category_monthly_revenue(sales),
        ("A", "S", "SS", "202001", 5.0, 50.0, 2, 1), ("A", "S", "SS", "202002", 1.0, 10.0, 1, 1),
        ("A", "S", "SS", "202101", 9.0, 90.0, 1, 1), (None, "S", "SS", "202001", 4.0, 40.0, 1, 1),
    )
    expect(
        market.category_seasonal_index(sales),
        ("A", "202001", 5.0, 3.0, 1.666667, 0.444444), ("A", "202002", 1.0, 3.0, 0.333333, 0.444444),
        (None, "202001", 4.0, 4.0, 1.0, 0.0),
    )


def test_province_reports(spark, sales):
    profiles = [(1, "X", "K1"), (1, "X", "K2"), (1, "Y", "K1"), (2, "X", "K1")]
    shops = b.shops(spark, [{"shop_id": s, "provinsi": p, "kabupaten": k} for s, p, k in profiles])
    expect(market.province_category_revenue(sales, shops), ("X", "A", 150.0, 15.0, 2), ("X", None, 40.0, 4.0, 1), ("Y", "A", 140.0, 14.0, 1))
    expect(
        market.province_monthly_revenue(sales, shops),
        ("X", "202001", "month 202001", 90.0, 3), ("X", "202002", "month 202002", 10.0, 1), ("X", "202101", "month 202101", 90.0, 1),
        ("Y", "202001", "month 202001", 50.0, 2), ("Y", "202101", "month 202101", 90.0, 1),
    )


def test_directory_reports(spark):
    rows = [
        (1, "X", "r", "mikro", 10.0), (1, "X", "r", "mikro", 10.0), (2, "X", "r", "mikro", 30.0), (3, "Y", "r", "mikro", None),
        (4, "Y", None, "besar", 7.0),
    ]
    directory = spark.createDataFrame(rows, "shop_id long, provinsi string, tipe_toko string, umkm string, annual_turnover double")
    expect(market.province_size_class_counts(directory), ("X", "mikro", 2, 40.0), ("Y", "mikro", 1, None), ("Y", "besar", 1, 7.0))
    expect(market.shop_type_size_summary(directory), ("r", "mikro", 3, 20.0), (None, "besar", 1, 7.0))


def test_sketched_quantiles_of_small_groups_are_exact(spark):
    prices = spark.range(1, 6).selectExpr(
        "'A' AS parent_name", "'S' AS sub_name", "'SS' AS sub_sub_name", "'202001' AS yearmonth", "CAST(id AS double) AS price"
    )
    expect(approx.approx_peer_fences(prices), ("A", "S", "SS", "202001", 2.0, 4.0, -1.0, 7.0))
    shops = spark.range(1, 12).selectExpr("CASE WHEN id < 11 THEN CAST(id AS double) END AS annual_turnover")
    expect(approx.approx_turnover_deciles(shops), *[(d, float(d), 10) for d in range(1, 10)])
