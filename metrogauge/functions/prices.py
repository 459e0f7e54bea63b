"""Inflation adjustment from nominal to constant dollars."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import DOLLAR_YEAR
from metrogauge.functions.columns import Expression, column

# Annual averages of the U.S. consumer price index for all urban consumers (1982-84 = 100).
# The value for 2024 is preliminary.
CPI_U = {
    2014: 236.736,
    2015: 237.017,
    2016: 240.007,
    2017: 245.120,
    2018: 251.107,
    2019: 255.657,
    2020: 258.811,
    2021: 270.970,
    2022: 292.655,
    2023: 304.702,
    2024: 314.175,
}

_MAX_YEARS = 10_000


@dataclass(frozen=True)
class PriceIndex:
    """Annual price levels for inflation adjustment.

    The index has one value per calendar year regardless of data volume, so it is inlined in the query
    plan as a literal, which avoids a join when adjusting wages.
    """

    levels: Mapping[int, float] = field(default_factory=lambda: CPI_U)
    dollar_year: int = DOLLAR_YEAR

    @classmethod
    def from_table(cls, cpi_df: DataFrame, dollar_year: int = DOLLAR_YEAR) -> Self:
        """Build a price index from a DataFrame with ``year`` and ``cpi`` columns."""
        rows = cpi_df.select("year", "cpi").take(_MAX_YEARS + 1)
        levels = dict(rows)
        if len(rows) > min(len(levels), _MAX_YEARS):
            raise ValueError("A price index must have one row per calendar year.")
        return cls(levels, dollar_year)

    def factors(self) -> dict[int, float]:
        """Return each year's adjustment factor to ``dollar_year``, where both price levels are positive and finite."""
        valid_levels = {
            year: level
            for year, level in self.levels.items()
            if level and 0 < level < math.inf
        }
        if self.dollar_year not in valid_levels:
            return {}
        return {
            year: valid_levels[self.dollar_year] / level
            for year, level in sorted(valid_levels.items())
        }

    def factor(self, year_col: str = "year") -> Column:
        """Look up the factor for each row's year. Defaults to 1 without a valid price level, so wages stay nominal."""
        entries = ", ".join(
            f"{year:d}L, {float(factor)!r}D" for year, factor in self.factors().items()
        )
        return F.expr(
            f"coalesce(try_element_at(map({entries}), bigint({year_col})), 1D)"
            if entries
            else "1D"
        )

    def restate(self, nominal: Expression, year_col: str = "year") -> Column:
        """Convert ``nominal`` to real dollars."""
        return column(nominal) * self.factor(year_col)
