"""Incremental refresh of the annual stores.

A stored year is reused only if a full rebuild of the study would reproduce it: its sources are unchanged, its
quarters and prices match the study's, and its growth is consistent with the study's previous year.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import bigint_array, is_in_integers
from metrogauge.functions.windows import BY_YEAR
from metrogauge.metrics import permits, wages
from metrogauge.metrics.study import Series, Study
from metrogauge.operators.keyed import upsert_rows, anti_join
from metrogauge.operators.panel import METRO_YEAR_KEY, build_metro_year_grid
from metrogauge.operators.skew import skew_aware_semi_join
from metrogauge.plans.staleness import get_primary_causes
from metrogauge.plans.warehouse import STALE_YEARS_SCHEMA
from metrogauge.session import materialize, create_empty_df
from metrogauge.sources.table import Table
from metrogauge.sources.wage_files import TOTAL_LEVEL

logger = logging.getLogger(__name__)

# These causes require a rebuild from source. For any other, a year can be recomputed from the stored totals.
_REBUILD_CAUSES = ("missing", "own", "quarters")


@dataclass(frozen=True)
class MeasureSpec:
    """Specification for building a measure (wages or permits) from its source rows."""

    code_column: str
    # SQL predicate that selects the source rows containing area totals.
    is_total: str
    build: Callable[[Study, DataFrame], Series]
    detail: Callable[[Study, DataFrame], DataFrame]
    growth_column: str
    with_growth: Callable[[DataFrame], DataFrame]
    # Recomputes all derived columns from the stored totals.
    restate: Callable[[Study, DataFrame], DataFrame]
    # Returns the metadata columns that record the settings used to build a stored year.
    record: Callable[[Study], dict[str, Column]]

    def rows_of(self, source_rows: DataFrame, study: Study) -> DataFrame:
        """Filter the source rows to area totals for the study's metros and years."""
        totals = source_rows.filter(self.is_total).filter(
            is_in_integers("year", study.years)
        )
        return skew_aware_semi_join(
            totals,
            study.metros.selectExpr(f"code AS {self.code_column}"),
            ["year", "row_no"],
        )

    def as_stored(self, annual: DataFrame, study: Study) -> DataFrame:
        """Add the store's metadata columns. ``annual`` must contain each metro's full series."""
        return annual.withColumns({**self.record(study), **_compared_year_columns()})


def _compared_year_columns() -> dict[str, Column]:
    return {"compared_year": F.expr(f"lag(year) {BY_YEAR}")}


WAGES = MeasureSpec(
    code_column="cbsa_code",
    is_total=f"agglvl_code = {TOTAL_LEVEL}",
    build=wages.build_wages,
    detail=lambda study, rows: wages.quarterly_wages(wages.wage_panel(study, rows)),
    growth_column="change_real_wage",
    with_growth=wages.with_wage_growth,
    restate=lambda study, stored: wages.with_real_wages(stored, study.prices),
    record=lambda study: {
        "quarters": bigint_array(study.quarters),
        "price_factor": study.prices.factor(),
    },
)
PERMITS = MeasureSpec(
    code_column="cbsa",
    is_total="cbsa IS NOT NULL",
    build=lambda study, rows: permits.build_permits(study.whole_years(), rows),
    detail=lambda study, rows: permits.monthly_permits(
        permits.build_permit_panel(study.whole_years(), rows)
    ),
    growth_column="change_permit",
    with_growth=permits.with_permit_growth,
    restate=lambda _, stored: permits.with_permit_growth(stored),
    record=lambda _: {},
)


@dataclass(frozen=True)
class RefreshResult:
    # The store's rows for the study, after the refresh.
    annual: DataFrame
    # Quarterly or monthly rows, for the rebuilt metros only.
    detail: DataFrame
    # The (code, year) keys that were missing from the store before the refresh.
    missing_keys: DataFrame
    # The study's metros that were rebuilt from source.
    rebuilt_metros: DataFrame


def filter_to_study(df: DataFrame, study: Study) -> DataFrame:
    study_year_rows = df.filter(is_in_integers("year", study.years))
    return study_year_rows.join(
        study.metros.select("code"), "code", "left_semi"
    ).select(*df.columns)


def missing_keys(study: Study, stored: DataFrame) -> DataFrame:
    """Return the study's ``(code, year)`` keys that have no row in ``stored``."""
    expected_keys = build_metro_year_grid(study.metros.select("code"), study.years)
    return anti_join(
        expected_keys,
        stored.filter(is_in_integers("year", study.years)),
        METRO_YEAR_KEY,
    )


def filter_metros_by_keys(study: Study, keys: DataFrame) -> DataFrame:
    """Materialize and return the study's metros whose code appears in ``keys``."""
    return materialize(
        study.metros.join(keys.select("code").distinct(), "code", "left_semi")
    )


def find_years_to_refresh(
    measure: MeasureSpec,
    study: Study,
    stored: DataFrame,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return the study's ``(code, year)`` keys that need a refresh, each with the first matching ``cause``.

    In order: ``missing`` (not stored), ``own`` (source rows changed, per ``marks``), ``quarters`` or ``price_factor``
    (built with different settings), and ``previous`` (year-over-year growth is stale, per ``marks`` or stored values).
    """
    marks = (
        create_empty_df(stored.sparkSession, STALE_YEARS_SCHEMA)
        if marks is None
        else marks
    )
    existing = stored.filter(is_in_integers("year", study.years)).withColumnRenamed(
        measure.growth_column, "stored_growth"
    )
    joined = (
        build_metro_year_grid(study.metros.select("code"), study.years)
        .join(existing.withColumn("is_stored", F.lit(True)), METRO_YEAR_KEY, "left")
        .join(get_primary_causes(marks), METRO_YEAR_KEY, "left")
    )
    cause = F.when(F.isnull("is_stored"), "missing").when(
        F.col("cause") == "own", "own"
    )
    for name, setting in measure.record(study).items():
        cause = cause.when(~F.col(name).eqNullSafe(setting), name)
    growth_matches = f"compared_year <=> lag(year) {BY_YEAR} AND stored_growth <=> {measure.growth_column}"
    # Skip the study's first year, which keeps any growth computed by a longer study.
    is_growth_stale = (
        f"year > {min(study.years, default=0):d} AND NOT ({growth_matches})"
    )
    cause = cause.when(F.expr(f"cause = 'previous' OR {is_growth_stale}"), "previous")
    return (
        measure.with_growth(joined)
        .select(*METRO_YEAR_KEY, cause.alias("cause"))
        .filter("cause IS NOT NULL")
    )


def refresh(
    measure: MeasureSpec,
    store: Table,
    study: Study,
    source_rows: DataFrame,
    force: bool = False,
    recompute_growth: bool = False,
    marks: DataFrame | None = None,
    before_storing: Callable[[DataFrame, DataFrame], object] | None = None,
) -> RefreshResult:
    """Refresh the metros identified by ``find_years_to_refresh``, or rebuild all metros if ``force`` is set.

    Each metro is refreshed for all of the study's years: from source where required, otherwise from its stored totals.
    Growth is computed over those years only, so the first has none. ``recompute_growth`` also includes the metro's
    other stored years. If nothing needs a refresh, no sources are read and nothing is written. Otherwise, before the
    write, ``before_storing`` receives the new detail rows and the stored years whose non-growth values will change.
    """
    stored = store.read()
    if force:
        stale_metros = study.metros.withColumn("needs_sources", F.lit(True))
    else:
        needs_sources = F.bool_or(F.col("cause").isin(*_REBUILD_CAUSES)).alias(
            "needs_sources"
        )
        rebuild_flags = (
            find_years_to_refresh(measure, study, stored, marks)
            .groupBy("code")
            .agg(needs_sources)
        )
        stale_metros = materialize(study.metros.join(rebuild_flags, "code"))
    rebuild_count, restate_count = stale_metros.selectExpr(
        "count_if(needs_sources)", "count_if(NOT needs_sources)"
    ).first()
    rebuild_scope = replace(
        study, metros=stale_metros.filter("needs_sources").drop("needs_sources")
    )
    restate_scope = replace(study, metros=stale_metros.filter("NOT needs_sources"))

    annual_dfs = (
        [measure.restate(study, filter_to_study(stored, restate_scope))]
        if restate_count
        else []
    )
    if rebuild_count:
        detail, annual = measure.build(
            rebuild_scope, measure.rows_of(source_rows, rebuild_scope)
        )
        annual_dfs.append(annual)
    else:
        detail = measure.detail(study, source_rows).limit(0)
    if annual_dfs:
        updates = reduce(
            DataFrame.unionByName, (measure.as_stored(df, study) for df in annual_dfs)
        )
        if before_storing:
            old_rows = stored.drop("area", measure.growth_column, "compared_year")
            new_rows = updates.select(*old_rows.columns)
            before_storing(
                detail,
                old_rows.join(new_rows, METRO_YEAR_KEY, "left_semi").subtract(new_rows),
            )
        if recompute_growth:
            history = upsert_rows(
                stored.join(stale_metros, "code", "left_semi"), updates, METRO_YEAR_KEY
            )
            updates = measure.with_growth(history).withColumns(_compared_year_columns())
        store.upsert(updates)
        logger.info(
            "Rebuilt %d and restated %d metros in %s.",
            rebuild_count,
            restate_count,
            store.path,
        )
    annual = filter_to_study(store.read(), study).drop(
        "compared_year", *measure.record(study)
    )
    return RefreshResult(
        annual, detail, missing_keys(study, stored), rebuild_scope.metros
    )


def build_refresh_report(result: RefreshResult) -> DataFrame:
    """Return the refreshed rows with ``was_missing`` (per row) and ``rebuilt`` (per metro) flags."""
    return (
        result.annual.join(
            result.missing_keys.selectExpr("*", "true AS was_missing"),
            METRO_YEAR_KEY,
            "left",
        )
        .join(
            result.rebuilt_metros.selectExpr("code", "true AS rebuilt"), "code", "left"
        )
        .select(*result.annual.columns, "was_missing", "rebuilt")
        .fillna(False)
    )
