"""The per-listing monthly series order shared by the differencing, prorating and imputing stages.

A listing's series holds the rows of one ``item_id`` across all shops, ordered by month. Several
rows can share a month (one per category triple, or per shop when an id moved), so the order is
completed by fixed tie-breakers; NULLs sort first. Windows over it are partitioned by ``item_id``
only, so a single hash partitioning on ``item_id`` serves every series stage.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

CATEGORY = ["parent_name", "sub_name", "sub_sub_name"]
KEY = ["shop_id", "item_id"]


def series_window(*tie_breakers: str) -> WindowSpec:
    """Window over a listing's rows by month, then ``tie_breakers`` (ascending, NULLs first)."""
    order = [F.col("yearmonth").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    return Window.partitionBy("item_id").orderBy(*order)


# Tie-breakers of the rollup series: shop, mean scrape time, then the category triple.
ROLLUP_TIES = ("shop_id", "scraper_timestamp", *CATEGORY)
