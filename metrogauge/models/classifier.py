"""Logistic regression for the probability that a metro's demand will outpace its supply next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import is_finite_positive
from metrogauge.functions.windows import BY_YEAR, START, rows_between
from metrogauge.session import materialize

_PRIOR_YEARS_WINDOW = rows_between("year", START, -1)
_LAG_2_TO_4_WINDOW = rows_between("year", -4, -2)


def _last(expr: str) -> str:
    return f"lag({expr}) {BY_YEAR}"


def _clipped_log_sql(ratio: str, limit: float) -> str:
    """Return SQL for the log of ``ratio`` (0 if null), clipped to +/- ``limit`` so data gaps don't dominate."""
    return f"least(greatest(coalesce(ln({ratio}), 0), -{limit}D), {limit}D)"


# Features use only prior years to avoid leakage. Short-term deviations tend to
# revert to the mean, while long-run growth tends to persist.
FEATURES = {
    "last_permit_growth": _clipped_log_sql(_last("permit_index"), 0.5),
    "last_wage_growth": _clipped_log_sql(_last("wage_index"), 0.5),
    "permits_above_usual": _clipped_log_sql(
        f"try_divide({_last('total_permits')}, avg(total_permits) {_LAG_2_TO_4_WINDOW})",
        0.5,
    ),
    "wages_above_usual": _clipped_log_sql(
        f"try_divide({_last('real_total_wages')}, max(real_total_wages) {_LAG_2_TO_4_WINDOW})",
        0.5,
    ),
    "permit_trend": f"coalesce(avg({_clipped_log_sql('permit_index', 0.2)}) {_PRIOR_YEARS_WINDOW}, 0)",
    "wage_trend": f"coalesce(avg({_clipped_log_sql('wage_index', 0.08)}) {_PRIOR_YEARS_WINDOW}, 0)",
}


def predict_tightness_probabilities(
    annual_metrics: DataFrame, last_training_year: int
) -> DataFrame:
    """Train on the years through ``last_training_year`` and predict a ``probability`` for each later year.

    A metro-year is included only if its pressure and the previous year's are both finite and positive. The
    label ``is_tight`` is true when its pressure is above 1.
    """
    features_df = annual_metrics.selectExpr(
        "code",
        "year",
        "zoning_pressure",
        f"{_last('zoning_pressure')} AS previous_pressure",
        "zoning_pressure > 1 AS is_tight",
        *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
    )
    is_valid = is_finite_positive("zoning_pressure") & is_finite_positive(
        "previous_pressure"
    )
    samples_df = materialize(features_df.filter(is_valid))
    log_odds_sql = _fit_log_odds_sql(
        samples_df.filter(f"year <= {last_training_year:d}")
    )
    return samples_df.filter(f"year > {last_training_year:d}").selectExpr(
        "code",
        "year",
        "previous_pressure",
        "is_tight",
        f"1 / (1 + exp(-({log_odds_sql}))) AS probability",
    )


def _fit_log_odds_sql(samples_df: DataFrame) -> str:
    """Fit the model and return its log odds as SQL, rounding off digits that depend on summation order."""
    if samples_df.select("is_tight").distinct().count() < 2:
        return "0D"
    train_df = samples_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("double(is_tight) AS label"),
    )
    model = LogisticRegression(regParam=0.01).fit(train_df)
    terms = [
        f"{weight:.6f}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return " + ".join([f"{model.intercept:.6f}D", *terms])
