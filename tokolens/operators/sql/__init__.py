"""Reference SQL of the directory stages, for checking the Spark jobs against DuckDB.

Each ``<stage>.sql`` file beside this module states one stage as a plain SELECT over the stages
it reads (and the base tables ``snapshots``, ``listing_history`` and ``shops``). It is written from
the stage definitions, independently of the DataFrame code. ``reference_sql`` chains a stage with
everything it depends on into one self-contained query of common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

BASE_TABLES = ("snapshots", "listing_history", "shops")

# The stages each stage reads.
READS: dict[str, tuple[str, ...]] = {
    "clean_snapshots": ("snapshots",),
    "monthly_median_price": ("clean_snapshots",),
    "monthly_rollup": ("clean_snapshots", "monthly_median_price"),
    "counter_to_sales": ("monthly_rollup",),
    "scrape_intervals": ("monthly_rollup",),
    "prorate_sales": ("counter_to_sales", "scrape_intervals"),
    "insert_gap_month": ("prorate_sales",),
    "backfill_gap_attributes": ("insert_gap_month",),
    "impute_gap_sales": ("backfill_gap_attributes",),
    "sales_growth": ("impute_gap_sales",),
    "peer_fences": ("sales_growth",),
    "flagged_outliers": ("sales_growth", "peer_fences"),
    "remove_outliers": ("flagged_outliers",),
    "peer_outlier_rows": ("flagged_outliers",),
    "item_seasonal_index": ("remove_outliers",),
    "item_seasonal_variance": ("item_seasonal_index",),
    "item_seasonal_profile": ("item_seasonal_index", "item_seasonal_variance"),
    "item_eligibility": ("item_seasonal_profile",),
    "shop_eligibility": ("item_eligibility",),
    "listing_variants": ("remove_outliers", "listing_history"),
    "flag_reused_listings": ("listing_variants",),
    "shop_reuse_score": ("flag_reused_listings",),
    "active_shops": ("shop_eligibility", "shop_reuse_score"),
    "active_items": ("active_shops", "item_eligibility", "flag_reused_listings"),
    "active_item_months": ("remove_outliers", "active_items"),
    "shop_monthly_revenue": ("active_item_months",),
    "shop_seasonal_index": ("shop_monthly_revenue",),
    "shop_seasonal_variance": ("active_item_months", "shop_seasonal_index"),
    "item_price_range": ("shop_seasonal_variance",),
    "stable_category_items": ("item_price_range",),
    "flag_price_anomalies": ("stable_category_items",),
    "shop_revenue_volatility": ("flag_price_anomalies",),
    "price_clean_sales": ("flag_price_anomalies",),
    "shop_annual_turnover": ("price_clean_sales",),
    "classify_shop_size": ("shop_annual_turnover",),
    "shop_directory": ("classify_shop_size", "shops"),
    "unscreened_shop_turnover": ("prorate_sales", "shops"),
}

# Reports beside the stages, and what they read.
REPORTS: dict[str, tuple[str, ...]] = {
    "listing_lives": ("snapshots",),
    "title_at_scrape": ("snapshots", "listing_history"),
    "live_listings_by_day": ("listing_lives",),
    "listing_survival_curve": ("listing_lives",),
    "matched_price_index": ("monthly_median_price", "listing_lives"),
    "market_totals": ("price_clean_sales", "shops"),
    "snapshot_quarantine_build": ("snapshots",),
    "silent_listing_alerts": ("snapshots",),
    "distinct_listings_any_period": ("snapshots",),
}

_HERE = Path(__file__).parent


@cache
def stage_sql(stage: str) -> str:
    """The SELECT of one stage, over the stages it reads."""
    return (_HERE / f"{stage}.sql").read_text().strip().rstrip(";")


def _order(stage: str, seen: dict[str, None]) -> None:
    for dep in (READS | REPORTS).get(stage, ()):
        if dep not in BASE_TABLES:
            _order(dep, seen)
    seen.setdefault(stage, None)


def reference_sql(stage: str) -> str:
    """One DuckDB query computing ``stage`` from the base tables."""
    if stage not in READS | REPORTS:
        raise KeyError(stage)
    order: dict[str, None] = {}
    _order(stage, order)
    ctes = ",\n".join(f"{name} AS (\n{stage_sql(name)}\n)" for name in order)
    return f"WITH {ctes}\nSELECT * FROM {stage}"
