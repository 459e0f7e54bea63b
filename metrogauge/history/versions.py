"""Version history and point-in-time lookups for monthly permit totals."""

from pyspark.sql import DataFrame

from metrogauge.metrics.requests import get_requested_metros
from metrogauge.operators.keyed import last_per_key
from metrogauge.operators.ordered import (
    next_value,
    max_before,
    previous,
    scan,
    sum_before,
)
from metrogauge.operators.panel import METRO_MONTH_KEY, METRO_YEAR_KEY
from metrogauge.session import materialize


def build_version_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a month's corrected total was unchanged.

    Only the last correction per metro, month and timestamp is kept, so no version has a zero-length interval.
    """
    deduplicated = last_per_key(
        corrections, [*METRO_MONTH_KEY, "staged_at"], ["stage_id"], ["total_permits"]
    )
    lagged = scan(
        materialize(deduplicated),
        METRO_MONTH_KEY,
        ["staged_at"],
        {"before": previous("struct(total_permits)")},
    )
    changes = lagged.filter(
        "before IS NULL OR NOT before.total_permits <=> total_permits"
    ).drop("before")
    scan_columns = {"older": sum_before("1"), "valid_to": next_value("staged_at")}
    return scan(
        materialize(changes), METRO_MONTH_KEY, ["staged_at"], scan_columns
    ).selectExpr(
        *METRO_MONTH_KEY,
        "older + 1 AS version_no",
        "total_permits",
        "staged_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _compute_permit_deltas(permit_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deltas to the three annual sums for each event that sets or supersedes a monthly value.

    The ``figure`` struct sorts by precedence, and the highest is used: corrections override source rows,
    later corrections override earlier ones, and earlier rows in a file override later ones.
    """
    source_events = permit_rows.filter("cbsa IS NOT NULL").selectExpr(
        "cbsa AS code",
        "year",
        "month",
        "fetched_at AS moment",
        "struct(CAST(NULL AS TIMESTAMP_NTZ) AS staged_at, ~row_no AS precedence, total_units AS total) AS figure",
    )
    correction_events = corrections.selectExpr(
        *METRO_MONTH_KEY,
        "staged_at",
        "struct(staged_at, stage_id AS precedence, total_permits AS total)",
    )
    events = materialize(
        source_events.union(correction_events)
        .filter("month BETWEEN 1 AND 12")
        .distinct()
    )
    with_prior_max = scan(
        events, METRO_MONTH_KEY, ["moment", "figure"], {"held": max_before("figure")}
    )
    return with_prior_max.filter("held IS NULL OR figure > held").selectExpr(
        *METRO_YEAR_KEY,
        "moment",
        "struct(month, figure) AS arrival",
        "coalesce(figure.total, 0) - coalesce(held.total, 0) AS more_permits",
        "bigint(figure.total IS NOT NULL) - bigint(held.total IS NOT NULL) AS more_known",
        "bigint(figure.staged_at IS NOT NULL) - bigint(held.staged_at IS NOT NULL) AS more_corrected",
    )


def permits_as_of(
    requests: DataFrame,
    metros: DataFrame,
    permit_rows: DataFrame,
    corrections: DataFrame,
) -> DataFrame:
    """Return annual permit totals for each request's metros and years as of the request timestamp.

    Joining requests to permit events would fan out, pairing every request for a popular metro with each
    of its corrections. Instead, both are unioned into one timeline per metro and year, and each request
    takes the running sums of the preceding deltas.
    """
    request_events = get_requested_metros(requests, metros.select("code")).selectExpr(
        "request_id", "code", "explode(years) AS year", "requested_at AS moment"
    )
    timeline = materialize(
        _compute_permit_deltas(permit_rows, corrections).unionByName(
            request_events, allowMissingColumns=True
        )
    )
    scan_columns = {
        "total_permits": sum_before("more_permits"),
        "months_known": sum_before("more_known"),
        "months_corrected": sum_before("more_corrected"),
    }
    # Permit events have a null request_id and nulls sort first, so a request includes events with the same timestamp.
    running_totals = scan(
        timeline, METRO_YEAR_KEY, ["moment", "request_id", "arrival"], scan_columns
    )
    return running_totals.filter("request_id IS NOT NULL").select(
        "request_id", *METRO_YEAR_KEY, *scan_columns
    )
