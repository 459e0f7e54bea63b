"""Data quality checks that either fail the job or log a warning."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column

logger = logging.getLogger(__name__)


class DataError(ValueError):
    """Raised when the input violates a constraint that the results depend on."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise DataError(
            f"The {description} lack the columns {missing_cols}; they have {actual_cols}."
        )


def _count_with_example(df: DataFrame) -> tuple[int, str | None]:
    count, example = df.selectExpr("count(*)", "to_json(min(struct(*)))").first()
    return count, example


def require_empty(violations_df: DataFrame, description: str) -> None:
    """Eagerly evaluate ``violations_df`` and raise ``DataError`` if it has any rows."""
    count, example = _count_with_example(violations_df)
    if count:
        raise DataError(f"Found {count} {description}, such as {example}.")


def log_findings(findings_df: DataFrame, description: str) -> int:
    """Log a single summary warning if ``findings_df`` has any rows, and return the row count."""
    count, example = _count_with_example(findings_df)
    if count:
        logger.warning("Found %d %s, such as %s.", count, description, example)
    return count


def with_row_assertion(
    df: DataFrame, condition: Expression, message: Expression
) -> DataFrame:
    """Add a lazy assertion that fails the first job to read a row violating ``condition``, without an extra scan."""
    return df.filter(F.isnull(F.assert_true(column(condition), column(message))))
