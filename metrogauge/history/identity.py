"""Entity resolution for areas whose names or codes change across monthly permit files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns, is_in_integers
from metrogauge.functions.periods import YEAR_MONTH, quarters_to_months
from metrogauge.functions.text import normalize_area_name
from metrogauge.metrics.permits import (
    AREA_MONTH_KEY,
    select_area_totals,
    build_permit_panel,
    with_permit_growth,
)
from metrogauge.metrics.study import Study
from metrogauge.operators.components import connected_components
from metrogauge.operators.keyed import first_per_key, anti_join
from metrogauge.operators.panel import METRO_YEAR_KEY, compute_yearly_totals
from metrogauge.operators.skew import salted_join
from metrogauge.session import materialize


def build_name_history(permit_rows: DataFrame) -> DataFrame:
    """Return the periods in which each code's name and CSA were unchanged. Missing months do not end a period."""
    valid_rows = permit_rows.filter("cbsa IS NOT NULL AND month BETWEEN 1 AND 12")
    monthly_rows = first_per_key(
        valid_rows, AREA_MONTH_KEY, ["row_no"], ["metro_name", "csa"]
    )
    names = monthly_rows.filter("trim(metro_name) <> ''").withColumn(
        "name", normalize_area_name("metro_name")
    )
    window = "OVER (PARTITION BY cbsa ORDER BY year, month)"
    aggs = columns(
        f"min({YEAR_MONTH}) AS first_month",
        f"max({YEAR_MONTH}) AS last_month",
        "count(*) AS months_seen",
    )
    return (
        names.selectExpr(
            "*",
            f"NOT (lag(name) {window} <=> name AND lag(csa) {window} <=> csa) AS opens",
        )
        .selectExpr("*", f"count_if(opens) {window} AS period_no")
        .groupBy("cbsa", "period_no", "name", "csa")
        .agg(*aggs)
    )


def _get_names_by_code(permit_rows: DataFrame) -> DataFrame:
    """Return each distinct ``code`` and ``name`` pair with its ``last_seen`` month."""
    valid_rows = permit_rows.filter("cbsa IS NOT NULL")
    latest_months = valid_rows.groupBy("cbsa", "metro_name", "year").agg(
        F.expr("max(month) AS month")
    )
    names = latest_months.groupBy(
        F.expr("cbsa AS code"), normalize_area_name("metro_name").alias("name")
    )
    return materialize(names.agg(F.expr("max(struct(year, month)) AS last_seen")))


def _find_code_components(names: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``code`` that shares a name with another code.

    An edge from each code to the lowest code with the same name gives the same components as all pairwise edges.
    """
    non_null_names = names.filter("name IS NOT NULL")
    min_codes = non_null_names.groupBy("name").agg(F.expr("min(code) AS b"))
    edges = salted_join(
        non_null_names.selectExpr("name", "code AS a"), min_codes, ["name"], ["a"]
    )
    return connected_components(edges).withColumnRenamed("node", "code")


def build_identity_groups(permit_rows: DataFrame, metros: DataFrame) -> DataFrame:
    """Group codes that are transitively linked by shared names, and return each code with its group's attributes."""
    names = _get_names_by_code(permit_rows)
    codes = materialize(
        names.groupBy("code")
        .agg(F.expr("max(last_seen) AS last_seen"))
        .join(_find_code_components(names), "code", "left")
        .join(metros.selectExpr("code", "true AS is_listed"), "code", "left")
        .withColumn("component", F.coalesce("component", "code"))
    )
    aggs = columns(
        "min(code) AS group_code",
        "count(*) AS group_size",
        "max_by(code, struct(last_seen, ~code)) AS current_code",
        "min(IF(is_listed, code, NULL)) AS listed_code",
    )
    groups = codes.groupBy("component").agg(*aggs)
    return salted_join(
        codes.selectExpr("component", "code AS cbsa"), groups, ["component"], ["cbsa"]
    ).drop("component")


def backfill_recoded_permits(study: Study, permit_rows: DataFrame) -> DataFrame:
    """Compute annual permits, backfilling each metro's missing months from its unlisted alias codes.

    A recoded metro would otherwise show years of zero permits. If several aliases cover a month, the lowest code is used.
    """
    groups = materialize(_find_code_components(_get_names_by_code(permit_rows)))
    area_totals = select_area_totals(permit_rows).filter(
        is_in_integers("year", study.years)
    )
    alias_codes = anti_join(groups, study.metros, ["code"])
    alias_totals = compute_yearly_totals(
        area_totals, quarters_to_months(study.quarters)
    ).join(alias_codes, "code")
    alias_months = alias_totals.selectExpr(
        "component", "year", "code AS row_no", "inline(periods)"
    ).filter("found")
    group_totals = compute_yearly_totals(
        alias_months, quarters_to_months(study.quarters), ["component", "year"]
    )
    targets = groups.join(study.metros.select("code"), "code", "left_semi")
    fallbacks = salted_join(
        targets,
        group_totals.selectExpr("component", "year", "periods AS lent"),
        ["component"],
        ["code"],
    )

    backfill_expr = "coalesce(filter(lent, (month, i) -> month.found AND NOT periods[i].found).total, array()) AS borrowed"
    totals = (
        build_permit_panel(study, permit_rows)
        .join(fallbacks, METRO_YEAR_KEY, "left")
        .selectExpr(*METRO_YEAR_KEY, "total", backfill_expr)
        .selectExpr(
            *METRO_YEAR_KEY,
            "double(total) AS own_permits",
            "double(aggregate(array_compact(borrowed), total, (so_far, units) -> so_far + units)) AS total_permits",
            "bigint(size(borrowed)) AS borrowed_months",
        )
    )
    return with_permit_growth(totals)
