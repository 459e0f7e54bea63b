"""Analysis configuration and the result type for metric time series."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from metrogauge.defaults import BASE_YEAR, MONTHS, QUARTERS, YEARS
from metrogauge.functions.prices import PriceIndex


@dataclass(frozen=True)
class Study:
    """The metros and periods to analyse. ``metros`` has one row per ``code``, with its ``area``."""

    metros: DataFrame
    years: Sequence[int] = YEARS
    # In stored and published outputs, this filters wages only. Permits always cover all twelve months.
    quarters: Sequence[int] = QUARTERS
    base_year: int = BASE_YEAR
    prices: PriceIndex = field(default_factory=PriceIndex)
    # Whether a missing quarterly wage total or monthly permit file raises an error instead of leaving a gap.
    strict: bool = False

    def months(self) -> list[int]:
        """Return every month of the study's years as a YYYYMM integer, such as 201911."""
        return [year * 100 + month for year in self.years for month in MONTHS]

    def whole_years(self) -> Self:
        return replace(self, quarters=QUARTERS)


class Series(NamedTuple):
    """A metric at quarterly or monthly grain, with its annual rollup."""

    detail: DataFrame
    annual: DataFrame
