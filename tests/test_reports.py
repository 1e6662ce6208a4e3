"""Reports checked against brute-force computations in pandas."""

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tokolens.operators import approx, audits, market
from tokolens.plans.job import DirectoryJob
from tokolens.plans.stages import StageStore
from tokolens.sources import read_snapshots


def test_approx_distinct_within_tolerance(spark):
    snaps = read_snapshots(spark, sf_dir("sf0.01"))
    est = approx.approx_distinct_listings_by_category_month(snaps)
    exact = snaps.groupBy("parent_name", "sub_name", "sub_sub_name", F.date_format("scraper_timestamp", "yyyyMM").alias("yearmonth")).agg(
        F.count_distinct("item_id").alias("x_items"), F.count_distinct("shop_id").alias("x_shops"))
    keys = ["parent_name", "sub_name", "sub_sub_name", "yearmonth"]
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys]).toPandas()
    assert len(joined) == exact.count() == est.count()
    for e, x in (("n_items", "x_items"), ("n_shops", "x_shops")):
        err = (joined[e] - joined[x]).abs()
        assert (err <= (0.05 * joined[x]).clip(lower=2)).all()


def test_duplicates_and_coverage_match_pandas(spark):
    snaps = read_snapshots(spark, sf_dir("odd"))
    pdf = snaps.toPandas()
    dup = audits.duplicate_snapshot_rows(snaps).toPandas()
    counts = pdf.astype(str).value_counts()
    assert len(dup) == int((counts > 1).sum())
    assert int(dup["copies"].sum()) == int(counts[counts > 1].sum())
    cov = audits.scrape_coverage_by_month(snaps).toPandas()
    assert int(cov["n_rows"].sum()) == len(pdf)


def test_top_shops_two_step_ranking_equals_single_window(spark):
    job = DirectoryJob.from_tables(spark, sf_dir("sf0.01"), store=StageStore.new_run(spark, "t"))
    d = job.shop_directory
    top = market.top_shops_by_province(d, k=3).toPandas()
    ref = d.select("provinsi", "shop_id", "annual_turnover").dropDuplicates(["provinsi", "shop_id"]).toPandas()
    ref = ref.sort_values(["annual_turnover", "shop_id"], ascending=[False, True], na_position="last")
    ref["rank_in_province"] = ref.groupby("provinsi", dropna=False).cumcount() + 1
    ref = ref[ref["rank_in_province"] <= 3]
    got = set(map(tuple, top[["provinsi", "rank_in_province", "shop_id"]].astype(str).values))
    exp = set(map(tuple, ref[["provinsi", "rank_in_province", "shop_id"]].astype(str).values))
    assert got == exp
    mix = market.shop_category_mix(job.price_clean_sales).toPandas()
    sums = mix.dropna(subset=["share"]).groupby("shop_id")["share"].sum()
    assert ((sums - 1).abs() < 1e-9).all()
    assert isinstance(mix, pd.DataFrame)
