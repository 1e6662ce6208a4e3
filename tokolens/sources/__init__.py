"""Typed reads of the scraper inputs."""

from tokolens.sources.tables import (
    LISTING_HISTORY_SCHEMA,
    SHOPS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    SchemaMismatchError,
    read_listing_history,
    read_reseller_listings,
    read_shops,
    read_snapshots,
    read_typed,
    table_path,
)

__all__ = [
    "LISTING_HISTORY_SCHEMA",
    "SHOPS_SCHEMA",
    "SNAPSHOTS_SCHEMA",
    "SchemaMismatchError",
    "read_listing_history",
    "read_reseller_listings",
    "read_shops",
    "read_snapshots",
    "read_typed",
    "table_path",
]
