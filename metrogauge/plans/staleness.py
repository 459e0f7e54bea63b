"""Track stored and published years invalidated by a change until a run refreshes them.

A year's metrics also depend on other years, so a change marks three kinds of years as stale, identified by ``cause``:

- ``own``: the changed year itself, which must be rebuilt from source;
- ``previous``: any year whose growth and zoning pressure are computed against the changed year, usually just the next;
- ``base``: any year whose published structural gap uses the changed year as its base year.

A run only clears the stale marks for what it publishes, so marks outside its scope are preserved.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import is_in_integers
from metrogauge.metrics.study import Study
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize
from metrogauge.sources.table import Table

CAUSES = ["own", "previous", "base"]


def find_dependent_years(
    changed_keys: DataFrame, stored: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return the ``(code, year)`` keys that depend on ``changed_keys``, with one row per key and ``cause``."""

    def select_dependencies(
        df: DataFrame, reference_column: str, cause: str
    ) -> DataFrame:
        dependencies = df.selectExpr(
            *METRO_YEAR_KEY, f"'{cause}' AS cause", f"{reference_column} AS referred"
        )
        return dependencies.filter("referred < year OR cause = 'own'")

    dependencies = select_dependencies(stored, "year", "own").union(
        select_dependencies(stored, "compared_year", "previous")
    )
    dependencies = dependencies.union(select_dependencies(gaps, "base_year", "base"))
    upstream_keys = changed_keys.withColumnRenamed("year", "referred")
    return dependencies.join(upstream_keys, ["code", "referred"], "left_semi").select(
        *METRO_YEAR_KEY, "cause"
    )


def get_primary_causes(marks: DataFrame) -> DataFrame:
    """Return the highest-priority cause for each ``(code, year)``, using the order of ``CAUSES``."""
    primary_cause = F.min_by("cause", F.array_position(F.lit(CAUSES), F.col("cause")))
    return marks.groupBy(*METRO_YEAR_KEY).agg(primary_cause.alias("cause"))


def find_stale_results(warehouse: Warehouse) -> DataFrame:
    """Return the primary cause for each published year with stale wages or permits."""
    return get_primary_causes(
        warehouse.stale_wages.read().union(warehouse.stale_permits.read())
    )


@dataclass(frozen=True)
class StaleYearTracker:
    """Tracks the stale years of one annual store."""

    marks: Table
    store: Table
    gaps: Table

    @classmethod
    def of_wages(cls, warehouse: Warehouse) -> Self:
        return cls(
            warehouse.stale_wages, warehouse.annual_wages, warehouse.cumulative_metrics
        )

    @classmethod
    def of_permits(cls, warehouse: Warehouse) -> Self:
        return cls(
            warehouse.stale_permits,
            warehouse.annual_permits,
            warehouse.cumulative_metrics,
        )

    def mark(self, changed_rows: DataFrame) -> None:
        """Mark the years that depend on any ``(code, year)`` in ``changed_rows`` as stale. No-op if the store is empty.

        Call this before applying the change, so that a failure between the steps cannot leave a stale year unmarked.
        """
        if self.store.is_empty():
            return
        changed_keys = materialize(changed_rows.select(*METRO_YEAR_KEY).distinct())
        if not changed_keys.isEmpty():
            self.marks.replace_keys(
                find_dependent_years(changed_keys, self.store.read(), self.gaps.read())
            )

    def settle(self, study: Study) -> None:
        """Clear the stale marks resolved by publishing ``study``, keeping ``base`` marks before its base year."""
        is_refreshed = is_in_integers("year", study.years) & F.expr(
            f"cause <> 'base' OR year >= {study.base_year:d}"
        )
        self.marks.remove_keys(
            self.marks.read()
            .filter(is_refreshed)
            .join(study.metros, "code", "left_semi")
        )
