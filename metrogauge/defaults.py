"""Default time periods for an analysis."""

YEARS = tuple(range(2014, 2025))
QUARTERS = (1, 2, 3, 4)
MONTHS = tuple(range(1, 13))

# The first year is only used for year-over-year comparison, so indices start in the second year.
BASE_YEAR = YEARS[1]

# Real wages are expressed in constant dollars of this year.
DOLLAR_YEAR = 2024
