"""Select metros from the metro dimension table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import is_in_integers
from metrogauge.operators.keyed import first_per_key


def deduplicate_metros(metro_list: DataFrame) -> DataFrame:
    """Deduplicate a parsed metro list by code, keeping the first occurrence."""
    return first_per_key(metro_list, ["code"], ["line_no"], ["area", "title"])


def list_metros(metros: DataFrame, codes: Iterable[int]) -> DataFrame:
    """Return the metros with the given codes, in display order. Unknown codes are ignored."""
    return metros.filter(is_in_integers("code", codes)).orderBy(
        "area", F.asc_nulls_last("title"), "code"
    )


def first_metros_by_state(metros: DataFrame, limit: int = 8) -> DataFrame:
    """Return the first ``limit`` metros by name per state title. A title such as ``PA-NJ`` forms its own group."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY title ORDER BY area, code) AS position"
    )
    top_metros = (
        metros.filter("title IS NOT NULL")
        .selectExpr("*", row_number_expr)
        .filter(f"position <= {limit:d}")
    )
    return top_metros.selectExpr("title", "bigint(position) AS list_no", "code", "area")


def get_metros_with_most_common_title(metros: DataFrame) -> DataFrame:
    """Return the metros with the most common title, breaking ties alphabetically."""
    title_counts = metros.filter("title IS NOT NULL").groupBy("title").count()
    return metros.join(
        title_counts.orderBy(F.desc("count"), "title").limit(1), "title", "left_semi"
    )
