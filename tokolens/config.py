"""Parameters of the directory job: reporting year, outage month and screening thresholds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobConfig:
    """Thresholds and calendar constants used by the screening and sizing stages.

    The defaults are the values the directory methodology is defined with.
    """

    year: int = 2020
    gap_month: str = "202008"
    donor_month: str = "202009"
    gap_timestamp: str = "2020-08-15 12:00:00"
    fence_k: float = 1.5
    max_item_variance: float = 3.25
    min_item_months: int = 5
    reuse_min_names: int = 4
    reuse_min_sub: int = 3
    reuse_min_sub_sub: int = 3
    max_price_range: float = 98.0
    price_anomaly_range: float = 95.0
    max_parent_names: int = 2
    max_sub_names: int = 3
    max_sub_sub_names: int = 3
    # Upper bounds (inclusive) of the micro, small and medium business classes, in local currency.
    size_bounds: tuple[float, float, float] = (300_000_000.0, 2_500_000_000.0, 50_000_000_000.0)

    @property
    def first_month(self) -> str:
        return f"{self.year}01"

    @property
    def last_month(self) -> str:
        return f"{self.year}12"


DEFAULT = JobConfig()
