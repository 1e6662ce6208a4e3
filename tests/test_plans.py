"""Physical plans: no Python in the hot path, no cartesian product, pruned scans, shop-level aggregates."""

import pytest

from tests.conftest import sf_dir
from tokolens.plans.job import DirectoryJob


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def job(spark):
    return DirectoryJob.from_tables(spark, sf_dir("sf0.001"))


@pytest.mark.parametrize("stage", ["prorate_sales", "remove_outliers", "active_item_months", "shop_directory"])
def test_no_python_or_cartesian(job, stage):
    plan = _plan(job.stage(stage))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(job):
    plan = _plan(job.stage("clean_snapshots").select("shop_id", "yearmonth"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "price" not in scan and "ingested_at" not in scan


def test_peer_fences_are_grouped_not_windowed(spark):
    from tokolens.operators.outliers import peer_fences

    schema = "parent_name string, sub_name string, sub_sub_name string, yearmonth string, price double, ch_m_sold_adj double"
    growth = spark.createDataFrame([("A", "S", "SS", "202001", 1.0, 0.5)], schema)
    plan = _plan(peer_fences(growth))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_shop_volatility_has_no_row_level_shop_window(spark):
    from tokolens.operators.revenue import shop_revenue_volatility

    schema = "shop_id bigint, item_id bigint, parent_name string, sub_name string, sub_sub_name string, yearmonth string, price double, m_sold_adj_final double, omset double, is_price_anom boolean"
    plan = _plan(shop_revenue_volatility(spark.createDataFrame([], schema)))
    steps = [line for line in plan.splitlines() if "Window [" in line or "HashAggregate(" in line]
    assert "HashAggregate(" in steps[-1]  # rows are reduced before any window sees them


def test_gap_month_stages_share_one_shuffle(job, spark, tmp_path):
    from tokolens.operators import imputation

    job.stage("prorate_sales").write.parquet(str(tmp_path / "prorated"))
    inserted = imputation.insert_gap_month(spark.read.parquet(str(tmp_path / "prorated")))
    plan = _plan(imputation.impute_gap_sales(imputation.backfill_gap_attributes(inserted)))
    assert plan.count("Exchange") == 1


def test_title_history_is_shuffled_once_and_reduced_before(spark, tmp_path):
    from tokolens.operators.screening import listing_variants
    from tokolens.sources import read_listing_history

    clean = spark.createDataFrame([(1, 1)], "shop_id bigint, item_id bigint")
    plan = _plan(listing_variants(clean, read_listing_history(spark, sf_dir("sf0.001"))).select("shop_id", "name"))
    above_scan = plan[: plan.index("FileScan")].splitlines()
    shuffles = [i for i, line in enumerate(above_scan) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1
    assert any("partial_collect_set" in line for line in above_scan[shuffles[0] :])
