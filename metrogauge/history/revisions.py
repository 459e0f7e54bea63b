"""Change detection between incoming and previously loaded data."""

from pyspark.sql import DataFrame

from metrogauge.functions.columns import columns
from metrogauge.operators.skew import skew_aware_semi_join
from metrogauge.session import materialize
from metrogauge.sources.wage_files import (
    FILE_KEY,
    SERIES_KEY,
    read_wage_files,
    wage_manifest,
)


def wage_revisions(loaded_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the series that incoming ``files`` revise, add or withdraw in previously loaded quarters.

    Only files for the overlapping quarters are parsed, and only the matching loaded rows are shuffled.
    """
    overlap = wage_manifest(files).join(
        loaded_rows.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
    )
    overlapping_files = skew_aware_semi_join(
        files, materialize(overlap.select("file_name")), ["file_name"]
    )
    new_rows = read_wage_files(overlapping_files, keep_others=False).rows
    cols = [*FILE_KEY, *SERIES_KEY, "row_no", "total_qtrly_wages AS wages"]
    new = new_rows.selectExpr(*cols, "true AS is_new")
    old = skew_aware_semi_join(
        loaded_rows, new.select(*FILE_KEY).distinct(), ["row_no"]
    ).selectExpr(*cols, "false AS is_new")
    aggs = columns(
        "bool_or(NOT is_new) AS in_old",
        "bool_or(is_new) AS in_new",
        "min_by(wages, IF(is_new, NULL, row_no)) AS old_wages",
        "min_by(wages, IF(is_new, row_no, NULL)) AS new_wages",
    )
    change = """CASE WHEN NOT in_old THEN 'added'
                     WHEN NOT in_new THEN 'withdrawn'
                     WHEN NOT old_wages <=> new_wages THEN 'revised' END AS change"""
    return (
        old.union(new)
        .dropna(subset=SERIES_KEY)
        .groupBy(*FILE_KEY, *SERIES_KEY)
        .agg(*aggs)
        .selectExpr(
            *FILE_KEY,
            *SERIES_KEY,
            change,
            "old_wages",
            "new_wages",
            "new_wages - old_wages AS difference"
        )
        .filter("change IS NOT NULL")
    )


def metro_list_changes(old_metros: DataFrame, new_metros: DataFrame) -> DataFrame:
    """Return the codes that are added, dropped, renamed or retitled in a new metro list.

    Renames matter because the annual mart also matches its stored series on the metro name.
    """
    old = old_metros.selectExpr(
        "code", "area AS old_area", "title AS old_title", "true AS in_old"
    )
    new = new_metros.selectExpr(
        "code", "area AS new_area", "title AS new_title", "true AS in_new"
    )
    change = """CASE WHEN in_old IS NULL THEN 'added'
                     WHEN in_new IS NULL THEN 'dropped'
                     WHEN NOT old_area <=> new_area THEN 'renamed'
                     WHEN NOT old_title <=> new_title THEN 'retitled' END AS change"""
    joined = old.join(new, "code", "full").selectExpr(
        "code", change, "old_area", "old_title", "new_area", "new_title"
    )
    return joined.filter("change IS NOT NULL")
