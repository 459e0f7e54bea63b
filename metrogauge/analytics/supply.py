"""Housing supply metrics relative to employment and by building size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import MONTHS, QUARTERS
from metrogauge.functions.columns import columns
from metrogauge.functions.windows import BY_YEAR
from metrogauge.metrics.permits import AREA_MONTH_KEY, SIZE_CLASSES
from metrogauge.operators.keyed import first_per_key
from metrogauge.operators.panel import METRO_YEAR_KEY, compute_yearly_totals
from metrogauge.sources.wage_files import TOTAL_LEVEL

_MONTHLY_EMPLOYMENT_COLUMNS = ["month1_emplvl", "month2_emplvl", "month3_emplvl"]


def compute_permits_per_job(
    annual_permits: DataFrame, wage_rows: DataFrame
) -> DataFrame:
    """Compute permits per 1,000 jobs and per new job. ``jobs`` is null unless all 12 monthly counts are positive."""
    all_positive = " AND ".join(f"{name} > 0" for name in _MONTHLY_EMPLOYMENT_COLUMNS)
    quarterly_df = wage_rows.filter(f"agglvl_code = {TOTAL_LEVEL}").selectExpr(
        "cbsa_code AS code",
        "year",
        "quarter AS period",
        "row_no",
        f"IF({all_positive}, {' + '.join(_MONTHLY_EMPLOYMENT_COLUMNS)}, NULL) AS total",
    )
    complete_years_df = compute_yearly_totals(quarterly_df, QUARTERS).filter(
        f"reported = {len(QUARTERS)}"
    )
    return (
        annual_permits.select(*METRO_YEAR_KEY, "total_permits")
        .join(
            complete_years_df.selectExpr(
                *METRO_YEAR_KEY, f"total / {len(MONTHS)} AS jobs"
            ),
            METRO_YEAR_KEY,
            "left",
        )
        .selectExpr("*", f"jobs - lag(jobs) {BY_YEAR} AS new_jobs")
        .selectExpr(
            "*",
            "1000 * total_permits / jobs AS permits_per_1000_jobs",
            "IF(new_jobs > 0, total_permits / new_jobs, NULL) AS permits_per_new_job",
        )
    )


def compute_structure_mix(metros: DataFrame, permit_rows: DataFrame) -> DataFrame:
    """Compare each building size's share of permitted units per metro and year with its share across all metros.

    Months with a null in any size class are excluded.
    """
    monthly_df = first_per_key(
        permit_rows.filter("cbsa IS NOT NULL"), AREA_MONTH_KEY, ["row_no"], SIZE_CLASSES
    )
    annual_df = (
        monthly_df.dropna(subset=SIZE_CLASSES)
        .groupBy(F.expr("cbsa AS code"), "year")
        .agg(*columns(*[f"sum({size}) AS {size}" for size in SIZE_CLASSES]))
        .join(metros.select("code"), "code", "left_semi")
        .selectExpr("*", f"{' + '.join(SIZE_CLASSES)} AS all_units")
    )
    # Safe to broadcast the national shares: one row per year, regardless of the number of metros.
    share_exprs = [
        f"try_divide(sum({size}), sum(all_units)) AS national_{size}"
        for size in SIZE_CLASSES
    ]
    national_df = F.broadcast(annual_df.groupBy("year").agg(*columns(*share_exprs)))
    stack_args = ", ".join(
        f"'{size}', {size}, national_{size}" for size in SIZE_CLASSES
    )
    return (
        annual_df.join(national_df, "year")
        .selectExpr(
            "*",
            f"stack({len(SIZE_CLASSES)}, {stack_args}) AS (size_class, units, national_share)",
        )
        .selectExpr(
            *METRO_YEAR_KEY,
            "size_class",
            "units",
            "try_divide(units, all_units) AS share",
            "national_share",
        )
        .selectExpr("*", "try_divide(share, national_share) AS concentration")
    )
