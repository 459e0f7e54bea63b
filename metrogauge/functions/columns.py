"""Shared helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a SQL expression string, such as a plain column name.
Expression = Column | str


def column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def columns(*expressions: Expression) -> list[Column]:
    return [column(expression) for expression in expressions]


def bigint_array(values: Iterable[int]) -> Column:
    """Build an array literal of the distinct ``values`` in ascending order."""
    literals = ", ".join(f"{value:d}" for value in sorted(set(values)))
    return F.expr(f"CAST(array({literals}) AS ARRAY<BIGINT>)")


def is_in_integers(column_name: str, values: Iterable[int]) -> Column:
    """Build ``column_name IN (values)`` for integers in a single call, regardless of list length."""
    literals = ", ".join(f"{value:d}" for value in sorted(set(values)))
    return F.expr(f"{column_name} IN ({literals})" if literals else "false")
