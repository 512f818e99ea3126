"""Default settings for the soybean study. Plans and jobs accept each of them as a parameter."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Years:
    """An inclusive range of crop years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"First year {self.first} is after last year {self.last}")

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    @classmethod
    def parse(cls, text: str) -> Years:
        """Parse a range from a string such as '1988-2024'."""
        first, last = text.split("-")
        return cls(int(first), int(last))

    def __contains__(self, year: int) -> bool:
        return self.first <= year <= self.last

    @property
    def condition(self) -> str:
        """SQL predicate that checks whether the ``year`` column is in this range."""
        return f"(year BETWEEN {self.first:d} AND {self.last:d})"


@dataclass(frozen=True)
class SourceOptions:
    """Options for reading the state tables' sources. By default, every estimate and reading is used as is.

    Attributes:
        period: Filter yields and areas to this period; 'YEAR' excludes in-season forecasts.
        areas: How to aggregate multiple area estimates for the same state and year.
        skip_placeholders: Exclude the sentinel values for unobserved months from the climate means.
        labels: How to aggregate the labels in a rating bucket, such as good and excellent.
    """

    period: str | None = None
    areas: Literal["mean", "sum"] = "sum"
    skip_placeholders: bool = False
    labels: Literal["mean", "sum"] = "mean"


FINAL_PERIOD = "YEAR"
DEFAULT_SOURCE_OPTIONS = SourceOptions()
FINAL_SOURCE_OPTIONS = SourceOptions(
    FINAL_PERIOD, areas="mean", skip_placeholders=True, labels="sum"
)

# The seven main soybean states, and the label for national rollup rows.
STATES = ("IA", "IL", "IN", "OH", "MO", "MN", "NE")
NATION = "US"
COMMODITY = "SOYBEANS"

PANEL_YEARS = Years(1988, 2024)
RATING_YEARS = Years(1988, 2025)
TRAINING_YEARS = Years(1988, 2019)
TARGET_YEAR = 2020
ROLLING_YEARS = Years(2010, 2024)
OUTLOOK_YEARS = Years(2020, 2024)

# Base year of the trend term, regardless of which years a panel covers.
TREND_BASE_YEAR = 1987
# Season with yield losses not explained by weather, modelled by the dummy variable ``dummy_2003``.
EVENT_YEAR = 2003

# Minimum number of seasons required to fit a regression, and to use a farm model for planning.
MIN_SEASONS = 5
MIN_PLANNING_SEASONS = 15
