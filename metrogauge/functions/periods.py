"""Calendar arithmetic on the integer columns ``year``, ``quarter`` and ``month``."""

from collections.abc import Iterable

from metrogauge.defaults import QUARTERS

# Consecutive periods have consecutive serial numbers, including across year boundaries.
MONTH_SERIAL = "(year * 12 + month)"
QUARTER_SERIAL = "(year * 4 + quarter)"

# The YYYYMM format used in file names and reports, e.g. 201911.
YEAR_MONTH = "(year * 100 + month)"

QUARTER_OF_MONTH = "((month + 2) DIV 3)"


def validate_quarters(quarters: Iterable[int]) -> list[int]:
    """Validate ``quarters`` and return them deduplicated and sorted."""
    unique_quarters = sorted(set(quarters))
    if not unique_quarters or not set(unique_quarters) <= set(QUARTERS):
        raise ValueError(
            f"Quarters must be one or more of {QUARTERS}, not {unique_quarters}."
        )
    return unique_quarters


def quarters_to_months(quarters: Iterable[int]) -> list[int]:
    return [
        3 * quarter - offset
        for quarter in validate_quarters(quarters)
        for offset in (2, 1, 0)
    ]
