"""Configuration for a projection run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from panelcast.functions.periods import shift_quarter


@dataclass(frozen=True)
class Settings:
    """Delivery scope and projection thresholds.

    Attributes:
        market: Market in the feed to project.
        channel: Sales channel that the panel represents.
        baseline_year: Year that growth is measured against.
        current_year: Year to project.
        quarters: Quarters to deliver. Prices and partner data are taken from these quarters.
        min_months: Minimum number of months a site must report in a quarter for that quarter to be usable.
        growth_bounds: Plausible range of year-on-year growth; values outside it are reset to 1.
        cap_quantile: Quantile at which donor slopes are capped.
        blank_tier: Default tier for cities whose tier is blank in the tier table.
        absent_tier: Default tier for cities missing from the tier table.
        retired_prefixes: Product prefix mappings for pack codes, as (retired, current) pairs.
    """

    market: str = "OAD"
    channel: str = "CHC"
    baseline_year: str = "2019"
    current_year: str = "2020"
    quarters: tuple[str, ...] = ("2020Q1", "2020Q2")
    min_months: int = 2
    growth_bounds: tuple[float, float] = (0.1, 10.0)
    cap_quantile: float = 0.9
    blank_tier: float = 5.0
    absent_tier: float = 1.0
    retired_prefixes: tuple[tuple[str, str], ...] = (
        ("47775", "58906"),
        ("06470", "64895"),
    )

    def __post_init__(self) -> None:
        if not all(re.fullmatch("[0-9]{4}", year) for year in self.years):
            raise ValueError(f"years must look like '2020', got {self.years}")
        if self.baseline_year >= self.current_year:
            raise ValueError(
                f"the baseline year must precede the current year, got {self.years}"
            )
        if not self.quarters or not all(
            re.fullmatch("[0-9]{4}Q[1-4]", quarter) for quarter in self.quarters
        ):
            raise ValueError(f"quarters must look like '2020Q1', got {self.quarters}")
        if not all(quarter.startswith(self.current_year) for quarter in self.quarters):
            raise ValueError(
                f"quarters must lie in the current year {self.current_year}, got {self.quarters}"
            )
        if not all(
            re.fullmatch("[0-9]{5}", prefix)
            for pair in self.retired_prefixes
            for prefix in pair
        ):
            raise ValueError(
                f"product prefixes must be five digits, got {self.retired_prefixes}"
            )
        if len(dict(self.retired_prefixes)) < len(self.retired_prefixes):
            raise ValueError(
                f"a prefix can be retired only once, got {self.retired_prefixes}"
            )
        if self.min_months < 1:
            raise ValueError(f"min_months must be at least 1, got {self.min_months}")
        if not 0 < self.growth_bounds[0] <= self.growth_bounds[1]:
            raise ValueError(
                f"growth bounds must be positive and ascending, got {self.growth_bounds}"
            )
        if not 0 <= self.cap_quantile <= 1:
            raise ValueError(
                f"cap_quantile must lie between 0 and 1, got {self.cap_quantile}"
            )

    @property
    def years(self) -> tuple[str, str]:
        """The baseline year and the current year."""
        return self.baseline_year, self.current_year

    @property
    def latest_quarter(self) -> str:
        """The latest delivered quarter."""
        return max(self.quarters)

    @property
    def latest_month(self) -> str:
        """The last month of the latest delivered quarter."""
        return f"{self.latest_quarter[:4]}{int(self.latest_quarter[5]) * 3:02d}"

    @property
    def previous_quarter(self) -> str:
        """The quarter before the latest one, i.e. the last quarter of the previous delivery."""
        return shift_quarter(self.latest_quarter, -1)

    @property
    def closing_time(self) -> datetime:
        """The exclusive end timestamp of the latest delivered quarter, in UTC."""
        next_quarter = shift_quarter(self.latest_quarter, 1)
        return datetime(
            int(next_quarter[:4]), int(next_quarter[5]) * 3 - 2, 1, tzinfo=UTC
        )


DEFAULT_SETTINGS = Settings()
