"""The shop directory job as a graph of named stages.

``DirectoryJob`` exposes every stage as an attribute. A stage is built on first access from its
inputs' stages, so asking for one stage builds exactly what it depends on. When the job has a
``StageStore``, the stages in ``stored`` are written as tables and read back: later stages then
start from the stored files instead of repeating the upstream plan (several stages are read by
more than one later stage), and a stopped run can resume from the stages that completed.

Data flow::

    snapshots -> clean_snapshots -> monthly_rollup -> prorate_sales -> insert_gap_month
      -> backfill_gap_attributes -> impute_gap_sales -> sales_growth -> peer_fences
      -> remove_outliers -+-> item_seasonal_index -> ... -> item_eligibility -> shop_eligibility
                          +-> listing_variants (+ listing_history) -> flag_reused_listings
                              -> shop_reuse_score
      active_shops -> active_items -> active_item_months -> shop_monthly_revenue
      -> shop_seasonal_index -> shop_seasonal_variance -> item_price_range
      -> stable_category_items -> flag_price_anomalies -+-> shop_revenue_volatility (report)
                                                        +-> price_clean_sales
      -> shop_annual_turnover -> classify_shop_size -> shop_directory (+ shops)
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tokolens.config import DEFAULT, JobConfig
from tokolens.operators import directory, imputation, outliers, revenue, sales, screening, seasonality
from tokolens.plans.stages import StageStore
from tokolens.sources import read_listing_history, read_shops, read_snapshots

# Stages stored whenever the job has a store: the ones later stages read more than once, and the
# ones a restarted run should not recompute. From the roll-up to the growth all stages keep a listing's rows
# together and are read once, so only the last one is stored: the rows are moved and sorted by listing once.
CHECKPOINT_STAGES = frozenset(
    {
        "monthly_rollup",
        "sales_growth",
        "remove_outliers",
        "item_eligibility",
        "shop_eligibility",
        "flag_reused_listings",
        "shop_reuse_score",
        "active_shops",
        "active_items",
        "active_item_months",
        "flag_price_anomalies",
        "shop_revenue_volatility",
        "price_clean_sales",
        "shop_directory",
    }
)

ALL_STAGES = (
    "snapshots",
    "listing_history",
    "shops",
    "clean_snapshots",
    "monthly_median_price",
    "monthly_rollup",
    "counter_to_sales",
    "scrape_intervals",
    "prorate_sales",
    "insert_gap_month",
    "backfill_gap_attributes",
    "impute_gap_sales",
    "sales_growth",
    "peer_fences",
    "flagged_outliers",
    "remove_outliers",
    "item_seasonal_index",
    "item_seasonal_variance",
    "item_seasonal_profile",
    "item_eligibility",
    "shop_eligibility",
    "listing_variants",
    "flag_reused_listings",
    "shop_reuse_score",
    "active_shops",
    "active_items",
    "active_item_months",
    "shop_monthly_revenue",
    "shop_seasonal_index",
    "shop_seasonal_variance",
    "item_price_range",
    "stable_category_items",
    "flag_price_anomalies",
    "shop_revenue_volatility",
    "price_clean_sales",
    "shop_annual_turnover",
    "classify_shop_size",
    "shop_directory",
)


class DirectoryJob:
    """Stages of the directory job over given input tables.

    ``snapshots``, ``listing_history`` and ``shops`` are DataFrames with the declared schemas of
    ``tokolens.sources``. ``stored`` names the stages written to ``store`` (default: the
    checkpoint stages; pass ``ALL_STAGES`` to store every stage).
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshots: DataFrame | None = None,
        listing_history: DataFrame | None = None,
        shops: DataFrame | None = None,
        *,
        config: JobConfig = DEFAULT,
        store: StageStore | None = None,
        stored: Iterable[str] = CHECKPOINT_STAGES,
        loaders: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.config = config
        self.store = store
        self.stored = frozenset(stored) - {"snapshots", "listing_history", "shops"}
        self._inputs = {"snapshots": snapshots, "listing_history": listing_history, "shops": shops}
        self._loaders = loaders or {}
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, **kwargs) -> DirectoryJob:
        """Job over the Parquet tables ``snapshots``, ``listing_history`` and ``shops`` in ``base_dir``.

        Each input is read (with its declared schema) only when a stage needs it.
        """
        loaders = {
            "snapshots": lambda: read_snapshots(spark, base_dir),
            "listing_history": lambda: read_listing_history(spark, base_dir),
            "shops": lambda: read_shops(spark, base_dir),
        }
        return cls(spark, loaders=loaders, **kwargs)

    # ------------------------------------------------------------------------------------------
    def stage(self, name: str) -> DataFrame:
        """The DataFrame of stage ``name``, built (and stored, when configured) on first use."""
        if name not in self._built:
            if name in self._inputs:
                df = self._inputs[name]
                if df is None:
                    if name not in self._loaders:
                        raise ValueError(f"the job has no {name} input")
                    df = self._loaders[name]()
            elif self.store is None or name not in self.stored:
                df = getattr(self, f"_build_{name}")()
            else:
                df = self.store.resumed(name)  # before its inputs are built, which nothing else may need
                if df is None:
                    df = self.store.put(name, getattr(self, f"_build_{name}")())
            self._built[name] = df
        return self._built[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_STAGES:
            return self.stage(name)
        raise AttributeError(name)

    def run(self) -> DataFrame:
        """Build every stage through the directory, including the volatility report."""
        self.stage("shop_revenue_volatility")
        return self.stage("shop_directory")

    # Builders, one per stage -------------------------------------------------------------------
    def _build_clean_snapshots(self):
        return sales.clean_snapshots(self.stage("snapshots"))

    def _build_monthly_median_price(self):
        return sales.monthly_median_price(self.stage("clean_snapshots"))

    def _build_monthly_rollup(self):
        return sales.monthly_rollup(self.stage("clean_snapshots"))

    def _build_counter_to_sales(self):
        return sales.counter_to_sales(self.stage("monthly_rollup"))

    def _build_scrape_intervals(self):
        return sales.scrape_intervals(self.stage("monthly_rollup"))

    def _build_prorate_sales(self):
        return sales.prorate_sales(self.stage("monthly_rollup"))

    def _build_insert_gap_month(self):
        return imputation.insert_gap_month(self.stage("prorate_sales"), self.config.gap_month)

    def _build_backfill_gap_attributes(self):
        return imputation.backfill_gap_attributes(self.stage("insert_gap_month"), self.config)

    def _build_impute_gap_sales(self):
        return imputation.impute_gap_sales(self.stage("backfill_gap_attributes"), self.config)

    def _build_sales_growth(self):
        return outliers.sales_growth(self.stage("impute_gap_sales"))

    def _build_peer_fences(self):
        return outliers.peer_fences(self.stage("sales_growth"), self.config.fence_k)

    def _build_flagged_outliers(self):
        return outliers.flag_outliers(self.stage("sales_growth"), self.stage("peer_fences"))

    def _build_remove_outliers(self):
        return outliers.remove_outliers(self.stage("flagged_outliers"))

    def _build_item_seasonal_index(self):
        return seasonality.item_seasonal_index(self.stage("remove_outliers"), self.config)

    def _build_item_seasonal_variance(self):
        return seasonality.item_seasonal_variance(self.stage("item_seasonal_index"))

    def _build_item_seasonal_profile(self):
        return seasonality.item_seasonal_profile(self.stage("item_seasonal_index"))

    def _build_item_eligibility(self):
        return seasonality.item_eligibility(self.stage("item_seasonal_profile"), self.config)

    def _build_shop_eligibility(self):
        return seasonality.shop_eligibility(self.stage("item_eligibility"))

    def _build_listing_variants(self):
        return screening.listing_variants(self.stage("remove_outliers"), self.stage("listing_history"))

    def _build_flag_reused_listings(self):
        return screening.flag_reused_listings(self.stage("listing_variants"), self.config)

    def _build_shop_reuse_score(self):
        return screening.shop_reuse_score(self.stage("flag_reused_listings"))

    def _build_active_shops(self):
        return screening.active_shops(self.stage("shop_eligibility"), self.stage("shop_reuse_score"))

    def _build_active_items(self):
        return screening.active_items(
            self.stage("active_shops"), self.stage("item_eligibility"), self.stage("flag_reused_listings")
        )

    def _build_active_item_months(self):
        return screening.active_item_months(self.stage("active_items"), self.stage("remove_outliers"), self.config)

    def _build_shop_monthly_revenue(self):
        return revenue.shop_monthly_revenue(self.stage("active_item_months"))

    def _build_shop_seasonal_index(self):
        return revenue.shop_seasonal_index(self.stage("shop_monthly_revenue"))

    def _build_shop_seasonal_variance(self):
        return revenue.shop_seasonal_variance(self.stage("shop_seasonal_index"), self.stage("active_item_months"))

    def _build_item_price_range(self):
        return revenue.item_price_range(self.stage("shop_seasonal_variance"), self.config)

    def _build_stable_category_items(self):
        return revenue.stable_category_items(self.stage("item_price_range"), self.config)

    def _build_flag_price_anomalies(self):
        return revenue.flag_price_anomalies(self.stage("stable_category_items"), self.config)

    def _build_shop_revenue_volatility(self):
        return revenue.shop_revenue_volatility(self.stage("flag_price_anomalies"))

    def _build_price_clean_sales(self):
        return revenue.price_clean_sales(self.stage("flag_price_anomalies"), self.config)

    def _build_shop_annual_turnover(self):
        return directory.shop_annual_turnover(self.stage("price_clean_sales"))

    def _build_classify_shop_size(self):
        return directory.classify_shop_size(self.stage("shop_annual_turnover"), self.config)

    def _build_shop_directory(self):
        return directory.shop_directory(self.stage("classify_shop_size"), self.stage("shops"))
