"""One listing worked by hand from its scrapes to the directory."""

import pytest

from tests import builders as b
from tokolens.plans.job import DirectoryJob
from tokolens.plans.stages import StageStore

SCRAPES = [
    ("2020-06-10 12:00:00", 1000.0, 30, 100),
    ("2020-07-10 12:00:00", 1000.0, 40, 160),
    ("2020-09-10 12:00:00", 1200.0, 50, 280),
    ("2020-10-10 12:00:00", 1200.0, 20, 270),
]


@pytest.fixture(scope="module")
def job(spark):
    snaps = b.snapshots(
        spark,
        [
            {"shop_id": 1, "item_id": 10, "scraper_timestamp": b.ts(t), "price": p, "sold": s, "sold_historical": h}
            for t, p, s, h in SCRAPES
        ],
    )
    hist = b.history(spark, [{"shop_id": 1, "item_id": 10, "scraper_timestamp": b.ts("2020-06-10 12:00:00")}])
    profile = b.shops(spark, [{"shop_id": 1}])
    return DirectoryJob(spark, snaps, hist, profile, store=StageStore.new_run(spark, "golden"))


def _by_month(df, *cols):
    return {r["yearmonth"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_prorated_months(job):
    got = _by_month(
        job.prorate_sales, "m_sold", "day_1st", "day_2nd", "days_m_sold", "next_m_sold", "nextd_m_sold", "m_sold_adj"
    )
    assert got == {
        "202006": (30, 9, 22, 40, 60, 31, 49.0),
        "202007": (60, 9, 23, 30, 120, 32, 104.0),
        "202009": (120, 9, 22, 31, 0, 31, 35.0),
        "202010": (0, 9, 23, 30, 0, 30, 0.0),
    }


def test_imputed_and_cleaned_months(job):
    got = _by_month(job.remove_outliers, "price", "m_sold_adj_final", "omset", "ch_m_sold_adj")
    assert {k: v[:3] for k, v in got.items()} == {
        "202006": (1000.0, 49.0, 49000.0),
        "202007": (1000.0, 104.0, 104000.0),
        "202008": (1200.0, 25.0, 30000.0),
        "202009": (1200.0, 10.0, 12000.0),
        "202010": (1200.0, 0.0, 0.0),
    }
    assert got["202006"][3] is None and got["202008"][3] is None and got["202009"][3] is None
    assert got["202007"][3] == pytest.approx(1.1224, abs=1e-4)
    assert got["202010"][3] == -1.0


def test_seasonal_index_and_screens(job):
    index = _by_month(job.item_seasonal_index, "seasonal_index")
    assert [round(index[m][0], 4) for m in sorted(index)] == [1.3032, 2.766, 0.6649, 0.266, 0.0]
    item = job.item_eligibility.first()
    assert (item["variance"], item["c_yearmonth"], item["is_parameter_1_2_not_app"]) == (0.97, 5, -1)
    assert job.active_shops.first()["is_active_shop"] is True


def test_shop_level_figures(job):
    assert job.shop_seasonal_variance.first()["variance"] == 0.88
    assert job.item_price_range.first()["perc_range"] == 16.67
    assert job.shop_revenue_volatility.first()["var_omset_new"] == 0.87521


def test_directory_row(job):
    rows = job.shop_directory.collect()
    assert len(rows) == 1
    assert (rows[0]["num_item"], rows[0]["annual_turnover"], rows[0]["umkm"]) == (1, 195000.0, "mikro")
