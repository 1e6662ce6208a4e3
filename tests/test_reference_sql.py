"""Every directory stage equals its independently written DuckDB statement."""

import duckdb
import pytest

from tests.conftest import sf_dir
from tests.helpers import rows_of
from tokolens.operators.directory import unscreened_shop_turnover
from tokolens.operators.outliers import peer_outlier_rows
from tokolens.operators.sql import READS, reference_sql
from tokolens.plans.job import DirectoryJob
from tokolens.plans.stages import StageStore

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def setting(request, spark):
    base = sf_dir(request.param)
    job = DirectoryJob.from_tables(spark, base, store=StageStore.new_run(spark, "test"))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("snapshots", "listing_history", "shops"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return job, con


def _spark_result(job, name):
    if name == "peer_outlier_rows":
        return peer_outlier_rows(job.stage("flagged_outliers"))
    if name == "unscreened_shop_turnover":
        return unscreened_shop_turnover(job.stage("prorate_sales"), job.stage("shops"))
    return job.stage(name)


def _without_ties(job, rows):
    """``rows`` with an empty variance where the exact one lies midway between two roundings, so either is right."""
    index = job.stage("item_seasonal_index").toPandas()
    exact = index.groupby(["shop_id", "item_id"])["seasonal_index"].var(ddof=0)
    ties = exact[((exact * 100) % 1 - 0.5).abs() < 1e-7].index
    return rows.assign(variance=rows["variance"].mask(rows.set_index(["shop_id", "item_id"]).index.isin(ties)))


@pytest.mark.parametrize("name", list(READS))
def test_stage_matches_reference_sql(setting, name):
    job, con = setting
    actual = _spark_result(job, name).toPandas()
    expected = con.sql(reference_sql(name)).df()
    assert list(actual.columns) == list(expected.columns)
    if name in ("item_seasonal_variance", "item_seasonal_profile", "item_eligibility"):
        actual, expected = _without_ties(job, actual), _without_ties(job, expected)
    assert rows_of(actual) == rows_of(expected)
