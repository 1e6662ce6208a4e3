"""Named jobs of the library, each a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is a folder holding the Parquet tables ``snapshots``, ``listing_history`` and
``shops``. Jobs that store stage tables put them in a fresh run folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tokolens.config import DEFAULT, JobConfig
from tokolens.plans.job import ALL_STAGES, CHECKPOINT_STAGES, DirectoryJob
from tokolens.plans.stages import StageStore
from tokolens.session import checkpoint_dir, prepare
from tokolens.sources import read_reseller_listings


def directory_job(
    spark: SparkSession,
    base_dir: str,
    *,
    stored: Iterable[str] = CHECKPOINT_STAGES,
    store: StageStore | None = None,
    config: JobConfig = DEFAULT,
) -> DirectoryJob:
    """A directory job over ``base_dir`` that stores its stages in a new run folder."""
    prepare(spark)
    store = store or StageStore.new_run(spark)
    return DirectoryJob.from_tables(spark, base_dir, store=store, config=config, stored=stored)


def _stage(name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return directory_job(spark, base_dir).stage(name)

    run.__name__ = name
    run.__doc__ = f"The ``{name}`` stage of the directory job over the tables in ``base_dir``."
    return run


clean_snapshots = _stage("clean_snapshots")
monthly_median_price = _stage("monthly_median_price")
monthly_rollup = _stage("monthly_rollup")
counter_to_sales = _stage("counter_to_sales")
scrape_intervals = _stage("scrape_intervals")
prorate_sales = _stage("prorate_sales")
insert_gap_month = _stage("insert_gap_month")
backfill_gap_attributes = _stage("backfill_gap_attributes")
impute_gap_sales = _stage("impute_gap_sales")
sales_growth = _stage("sales_growth")
peer_fences = _stage("peer_fences")
remove_outliers = _stage("remove_outliers")
item_seasonal_index = _stage("item_seasonal_index")
item_seasonal_variance = _stage("item_seasonal_variance")
item_seasonal_profile = _stage("item_seasonal_profile")
item_eligibility = _stage("item_eligibility")
shop_eligibility = _stage("shop_eligibility")
listing_variants = _stage("listing_variants")
flag_reused_listings = _stage("flag_reused_listings")
shop_reuse_score = _stage("shop_reuse_score")
active_shops = _stage("active_shops")
active_items = _stage("active_items")
active_item_months = _stage("active_item_months")
shop_monthly_revenue = _stage("shop_monthly_revenue")
shop_seasonal_index = _stage("shop_seasonal_index")
shop_seasonal_variance = _stage("shop_seasonal_variance")
item_price_range = _stage("item_price_range")
stable_category_items = _stage("stable_category_items")
flag_price_anomalies = _stage("flag_price_anomalies")
shop_revenue_volatility = _stage("shop_revenue_volatility")
price_clean_sales = _stage("price_clean_sales")
shop_annual_turnover = _stage("shop_annual_turnover")
classify_shop_size = _stage("classify_shop_size")
shop_directory = _stage("shop_directory")


def shop_directory_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job: every stage stored as its own table, the volatility report and the directory."""
    job = directory_job(spark, base_dir, stored=ALL_STAGES)
    for name in ALL_STAGES:
        job.stage(name)
    return job.stage("shop_directory")


def clean_monthly_sales_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """First half of the job: scrapes to cleaned, imputed, outlier-free monthly sales (all months)."""
    return directory_job(spark, base_dir).stage("remove_outliers")


def active_listing_selection_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Middle of the job: cleaned sales and titles to the reporting-year rows of active listings."""
    return directory_job(spark, base_dir).stage("active_item_months")


def peer_outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the listing-months removed as price or growth outliers, with their fences."""
    from tokolens.operators.outliers import peer_outlier_rows as audit

    return audit(directory_job(spark, base_dir).stage("flagged_outliers"))


def unscreened_shop_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quick directory from prorated reporting-year sales, without screens."""
    from tokolens.operators.directory import unscreened_shop_turnover as quick

    job = directory_job(spark, base_dir)
    return quick(job.stage("prorate_sales"), job.stage("shops"), job.config)


# Reports on the raw tables -----------------------------------------------------------------------
def _inputs(spark: SparkSession, base_dir: str) -> DirectoryJob:
    prepare(spark)
    return DirectoryJob.from_tables(spark, base_dir)


def snapshot_calendar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.snapshot_calendar_fields(_inputs(spark, base_dir).snapshots)


def scrape_coverage_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.scrape_coverage_by_month(_inputs(spark, base_dir).snapshots)


def duplicate_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.duplicate_snapshot_rows(_inputs(spark, base_dir).snapshots)


def counter_reset_events(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.counter_reset_events(_inputs(spark, base_dir).snapshots)


def shops_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    job = _inputs(spark, base_dir)
    return audits.shops_without_profile(job.snapshots, job.shops)


def item_id_shared_by_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.item_id_shared_by_shops(_inputs(spark, base_dir).snapshots)


def listing_lifespan(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.listing_lifespan(_inputs(spark, base_dir).snapshots)


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.price_change_events(_inputs(spark, base_dir).snapshots)


def listing_title_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.listing_title_changes(_inputs(spark, base_dir).listing_history)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.late_arrival_report(_inputs(spark, base_dir).snapshots)


def shop_profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import audits

    return audits.shop_profile_conflicts(_inputs(spark, base_dir).shops)


def approx_distinct_listings_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import approx

    return approx.approx_distinct_listings_by_category_month(_inputs(spark, base_dir).snapshots)


def shared_title_listing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings of all shops, resellers included, that are connected through identical titles."""
    from tokolens.operators import titles

    job = _inputs(spark, base_dir)
    checkpoint_dir(spark)  # the iterations checkpoint to the shared folder; fail early without one
    return titles.shared_title_listing_groups(job.listing_history.unionByName(read_reseller_listings(spark, base_dir)))


def title_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import titles

    return titles.title_category_model(_inputs(spark, base_dir).listing_history)


def title_at_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title each listing had when its price and sales were scraped."""
    from tokolens.operators import titles

    job = _inputs(spark, base_dir)
    return titles.title_at_scrape(job.snapshots, job.listing_history)


def live_listings_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings on sale on each day in each top-level category."""
    from tokolens.operators import lifetimes

    return lifetimes.live_listings_by_day(lifetimes.listing_lives(_inputs(spark, base_dir).snapshots))


def listing_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long listings stay on sale, by category."""
    from tokolens.operators import lifetimes

    lives = lifetimes.listing_lives(_inputs(spark, base_dir).snapshots)
    return lifetimes.listing_survival_curve(StageStore.new_run(spark, "survival").put("listing_lives", lives))


def matched_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly price index per top-level category, over listings seen in both months."""
    from tokolens.operators import lifetimes, prices

    job = _inputs(spark, base_dir)
    medians = StageStore.new_run(spark, "price-index").put("monthly_median_price", job.monthly_median_price)
    return prices.matched_price_index(medians, lifetimes.listing_lives(job.snapshots), job.config)


def price_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting changes of each listing's price level."""
    from tokolens.operators import prices

    return prices.price_level_shifts(_inputs(spark, base_dir).snapshots)


def distinct_listings_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct listings per category for every span of months, from stored monthly summaries."""
    from tokolens.operators import approx

    summaries = approx.monthly_listing_summaries(_inputs(spark, base_dir).snapshots)
    return approx.distinct_listings_any_period(StageStore.new_run(spark, "periods").put("monthly_summaries", summaries))


def shop_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop's revenue in the month after the scrapes end, and in their last month to test the forecast."""
    from tokolens.operators import forecast

    revenues = forecast.listing_month_revenue(_inputs(spark, base_dir).snapshots)
    revenues = StageStore.new_run(spark, "forecast").put("listing_month_revenue", revenues)
    return forecast.shop_revenue_forecast(revenues, ["202101", "202102"])


# Reports on the directory job's stages ----------------------------------------------------------
def approx_peer_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import approx

    job = directory_job(spark, base_dir)
    return approx.approx_peer_fences(job.sales_growth, job.config.fence_k)


def approx_turnover_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import approx

    return approx.approx_turnover_deciles(directory_job(spark, base_dir).classify_shop_size)


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    return market.category_monthly_revenue(directory_job(spark, base_dir).remove_outliers)


def category_seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    job = directory_job(spark, base_dir)
    return market.category_seasonal_index(job.remove_outliers, job.config)


def shop_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    return market.shop_category_mix(directory_job(spark, base_dir).price_clean_sales)


def province_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    job = directory_job(spark, base_dir)
    return market.province_category_revenue(job.price_clean_sales, job.shops)


def province_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    job = directory_job(spark, base_dir)
    return market.province_monthly_revenue(job.price_clean_sales, job.shops)


def province_size_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    return market.province_size_class_counts(directory_job(spark, base_dir).shop_directory)


def top_shops_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    return market.top_shops_by_province(directory_job(spark, base_dir).shop_directory)


def shop_type_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokolens.operators import market

    return market.shop_type_size_summary(directory_job(spark, base_dir).shop_directory)


def gap_month_sales_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned outage-month units per listing, beside the units carved out of the next month."""
    from tokolens.operators import gap_model

    job = directory_job(spark, base_dir, stored=CHECKPOINT_STAGES | {"prorate_sales", "impute_gap_sales"})  # read several times
    return gap_model.gap_month_sales_model(job.monthly_rollup, job.prorate_sales, job.impute_gap_sales, job.config)


def market_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screened revenue by province, category level and month, with all subtotals."""
    from tokolens.operators import market

    job = directory_job(spark, base_dir)
    return market.market_totals(job.price_clean_sales, job.shops)


def turnover_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover of each directory shop with its error range."""
    from tokolens.operators import confidence

    job = directory_job(spark, base_dir)
    listings = confidence.listing_turnovers(job.price_clean_sales)
    return confidence.turnover_confidence(job.store.put("listing_turnovers", listings))


def directory_limit_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the directory under looser and tighter limits on seasonality and lifespan."""
    from tokolens.operators import sweep

    variances, months = [1.0, 2.0, 3.25, 5.0], [3, 4, 5, 6, 7, 8]
    loosest = replace(DEFAULT, max_item_variance=max(variances), min_item_months=min(months))
    job = directory_job(spark, base_dir, config=loosest)
    return sweep.directory_limit_sweep(job.price_clean_sales, job.item_eligibility, variances, months, job.config)
