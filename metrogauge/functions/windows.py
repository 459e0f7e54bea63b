"""``OVER`` clauses for per-metro time series. The number of periods bounds partition size, so plain windows are safe."""

import math

PER_METRO = "OVER (PARTITION BY code)"
BY_YEAR = "OVER (PARTITION BY code ORDER BY year)"
BY_QUARTER = "OVER (PARTITION BY code ORDER BY year, quarter)"
BY_MONTH = "OVER (PARTITION BY code ORDER BY year, month)"

# Sentinel offsets for UNBOUNDED PRECEDING and UNBOUNDED FOLLOWING.
START, END = -math.inf, math.inf


def _frame_bound(offset: float) -> str:
    distance = "UNBOUNDED" if math.isinf(offset) else f"{abs(offset):d}"
    return f"{distance} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"


def rows_between(order_by: str, start: float, end: float) -> str:
    """Build a per-metro window with a ``ROWS`` frame from ``start`` to ``end``, relative to the current row."""
    return f"OVER (PARTITION BY code ORDER BY {order_by} ROWS BETWEEN {_frame_bound(start)} AND {_frame_bound(end)})"


def range_between(order_by: str, start: float, end: float) -> str:
    """Like ``rows_between``, but offsets apply to ``order_by`` values, so missing periods do not shift the frame."""
    return f"OVER (PARTITION BY code ORDER BY {order_by} RANGE BETWEEN {_frame_bound(start)} AND {_frame_bound(end)})"
