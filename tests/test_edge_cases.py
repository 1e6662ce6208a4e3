"""Both sides of each threshold and the semantic corner cases, fed straight to the operators."""

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tokolens.operators import directory, imputation, outliers, revenue, sales, screening, seasonality


def _snap(item=10, shop=1, t="2020-03-10 00:00:00", price=100.0, sold=1, hist=1, **kw):
    return {"shop_id": shop, "item_id": item, "scraper_timestamp": b.ts(t), "price": price, "sold": sold,
            "sold_historical": hist, **kw}


def test_repaired_counter_and_filter(spark):
    rows = [_snap(item=1, sold=None, hist=50), _snap(item=2, sold=9, hist=4), _snap(item=3, sold=7, hist=None),
            _snap(item=4, sold=0, hist=0)]
    got = {r["item_id"]: r["pre_sold_adj"] for r in sales.clean_snapshots(b.snapshots(spark, rows)).collect()}
    assert got == {1: 50, 2: 9}


def test_median_skips_null_and_interpolates(spark):
    rows = [_snap(price=p) for p in (1.0, 2.0, 4.0, 10.0, None)]
    med = sales.monthly_median_price(sales.clean_snapshots(b.snapshots(spark, rows))).first()["price_agg"]
    assert med == 3.0


def test_mean_scrape_time_rounds_half_up(spark):
    rows = [_snap(t="2020-03-10 00:00:00"), _snap(t="2020-03-10 00:00:01")]
    got = sales.monthly_rollup(sales.clean_snapshots(b.snapshots(spark, rows))).first()["scraper_timestamp"]
    assert got.second == 1


def test_first_month_null_sales_stay_null(spark):
    rows = [_snap(sold=None, hist=5)]
    got = sales.counter_to_sales(sales.monthly_rollup(sales.clean_snapshots(b.snapshots(spark, rows)))).first()
    assert got["m_sold"] is None


def test_id_moving_between_shops_is_one_series(spark):
    rows = [_snap(shop=1, t="2020-01-10 00:00:00", hist=10), _snap(shop=2, t="2020-02-10 00:00:00", hist=25)]
    got = sales.counter_to_sales(sales.monthly_rollup(sales.clean_snapshots(b.snapshots(spark, rows))))
    assert {r["shop_id"]: r["m_sold"] for r in got.collect()} == {1: 1, 2: 15}


@pytest.mark.parametrize(
    "first,second,days",
    [("2020-08-31 00:00:00", "2020-10-01 00:00:00", 0), ("2020-01-31 00:00:00", "2020-03-01 00:00:00", -1)],
)
def test_intervals_assume_adjacent_months(spark, first, second, days):
    rows = [_snap(t=first, hist=5), _snap(t=second, hist=9)]
    rollup = sales.monthly_rollup(sales.clean_snapshots(b.snapshots(spark, rows)))
    later = sales.prorate_sales(rollup).orderBy(F.desc("yearmonth")).first()
    assert later["days_m_sold"] == days
    if days == 0:
        assert later["m_sold_adj"] is None


def _prorated(spark, months_and_cats):
    rows = [_snap(t=t, hist=h, parent_name=c) for t, h, c in months_and_cats]
    return sales.prorate_sales(sales.monthly_rollup(sales.clean_snapshots(b.snapshots(spark, rows))))


def test_gap_rows_square_repeated_keys(spark):
    two_cats = _prorated(spark, [("2020-03-10 00:00:00", 5, "A"), ("2020-03-20 00:00:00", 6, "B")])
    got = imputation.insert_gap_month(two_cats)
    assert got.filter(F.col("yearmonth") == "202003").count() == 4
    assert got.filter(F.col("yearmonth") == "202008").count() == 1
    real_august = _prorated(spark, [("2020-08-10 00:00:00", 5, "A")])
    assert imputation.insert_gap_month(real_august).filter(F.col("yearmonth") == "202008").count() == 2


def test_no_september_means_no_august(spark):
    pr = _prorated(spark, [("2020-07-10 00:00:00", 5, "A"), ("2020-10-10 00:00:00", 9, "A")])
    imputed = imputation.impute_gap_sales(imputation.backfill_gap_attributes(imputation.insert_gap_month(pr)))
    assert imputed.filter(F.col("yearmonth") == "202008").count() == 0


def _growth_rows(spark, prices, cat="A"):
    schema = "shop_id bigint, item_id bigint, parent_name string, sub_name string, sub_sub_name string, yearmonth string, price double, m_sold bigint, m_sold_adj double, m_sold_adj_final double, omset double, ch_m_sold_adj double"
    data = [(1, i, cat, "S", "SS", "202003", p, 1, 1.0, 1.0, p, None) for i, p in enumerate(prices)]
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("cat", ["A", None])
def test_fence_value_on_fence_is_kept(spark, cat):
    kept = outliers.remove_outliers(outliers.flag_outliers(
        g := _growth_rows(spark, [10.0, 20.0, 30.0, 40.0, 70.0], cat), outliers.peer_fences(g)))
    assert kept.count() == 5
    dropped = outliers.remove_outliers(outliers.flag_outliers(
        g2 := _growth_rows(spark, [10.0, 20.0, 30.0, 40.0, 71.0], cat), outliers.peer_fences(g2)))
    assert dropped.count() == 4


def test_item_eligibility_thresholds(spark):
    schema = "shop_id bigint, item_id bigint, variance double, c_yearmonth bigint, average_in_aYear double"
    prof = spark.createDataFrame([(1, 1, 3.25, 5, 1.0), (1, 2, 3.26, 5, 1.0), (1, 3, 0.0, 4, 1.0)], schema)
    got = {r["item_id"]: r["is_parameter_1_2_not_app"] for r in seasonality.item_eligibility(prof).collect()}
    assert got == {1: -1, 2: 1, 3: 1}


def test_reuse_flag_counts(spark):
    schema = "shop_id bigint, item_id bigint, c_parent_name bigint, c_sub_name bigint, c_sub_sub_name bigint, c_name bigint, parent_name string, sub_name string, sub_sub_name string, name string"
    v = spark.createDataFrame([(1, 1, 1, 3, 3, 4, "a", "b", "c", "n"), (1, 2, 9, 3, 3, 3, "a", "b", "c", "n"),
                               (1, 3, 1, 2, 3, 4, "a", "b", "c", "n")], schema)
    got = {r["item_id"]: r["score_item_ganti2"] for r in screening.flag_reused_listings(v).collect()}
    assert got == {1: 1, 2: -1, 3: -1}


def test_shop_reuse_tie_at_zero_fails(spark):
    schema = "shop_id bigint, score_item_ganti2 bigint"
    flagged = spark.createDataFrame([(1, 1)] * 4 + [(1, -1)] * 4 + [(2, 1)] * 4 + [(2, -1)] * 5, schema)
    got = {r["shop_id"]: r["is_parameter_3_not_inc"] for r in screening.shop_reuse_score(flagged).collect()}
    assert got == {1: True, 2: False}


def test_price_range_threshold_and_flag(spark):
    schema = "variance double, shop_id bigint, item_id bigint, parent_name string, sub_name string, sub_sub_name string, yearmonth string, price double, m_sold_adj_final double, omset double"
    data = []
    for item, low in enumerate([6.0, 5.0, 2.0, 1.0]):
        data += [(0.0, 1, item, "A", "S", "SS", "202001", 100.0, 1.0, 1.0), (0.0, 1, item, "A", "S", "SS", "202002", low, 1.0, 1.0)]
    ranged = revenue.item_price_range(spark.createDataFrame(data, schema))
    flagged = revenue.flag_price_anomalies(revenue.stable_category_items(ranged))
    got = {r["item_id"]: r["is_price_anom"] for r in flagged.collect()}
    assert got == {0: False, 1: True, 2: True}


def test_volatility_example(spark):
    schema = "shop_id bigint, item_id bigint, parent_name string, sub_name string, sub_sub_name string, yearmonth string, price double, m_sold_adj_final double, omset double, is_price_anom boolean"
    data = [(1, 1, "A", "S", "SS", "202001", 1.0, 1.0, 50.0, False), (1, 2, "A", "S", "SS", "202001", 1.0, 1.0, 50.0, False),
            (1, 1, "A", "S", "SS", "202002", 1.0, 1.0, 150.0, False), (1, 2, "A", "S", "SS", "202002", 1.0, 1.0, 150.0, False)]
    rows = revenue.shop_revenue_volatility(spark.createDataFrame(data, schema)).collect()
    assert {r["avg_new"] for r in rows} == {400.0}
    assert sorted({r["seasonal_ratio_new"] for r in rows}) == [0.25, 0.75]
    assert {r["var_omset_new"] for r in rows} == {0.0625}


def test_size_class_bounds(spark):
    values = [3e8, 3e8 + 1, 2.5e9, 5e10, 5e10 + 1, None]
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "shop_id bigint, num_item bigint, annual_turnover double")
    got = [r["umkm"] for r in directory.classify_shop_size(df).orderBy("shop_id").collect()]
    assert got == ["mikro", "kecil", "kecil", "menengah", "besar", "besar"]


def test_directory_drops_unknown_and_repeats_profiles(spark):
    sized = spark.createDataFrame([(1, 1, 1.0, "mikro"), (2, 1, 1.0, "mikro")], "shop_id bigint, num_item bigint, annual_turnover double, umkm string")
    profiles = b.shops(spark, [{"shop_id": 1}, {"shop_id": 1, "kabupaten": "Other"}])
    assert directory.shop_directory(sized, profiles).count() == 2
