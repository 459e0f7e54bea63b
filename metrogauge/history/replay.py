"""Replay past refresh requests to measure their cost against a shared store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.metrics.requests import (
    clean_requests,
    get_requested_keys,
    get_requested_metros,
)
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.session import materialize


def replay_requests(requests: DataFrame, metros: DataFrame) -> DataFrame:
    """Compute the missing key count, rebuild cost and resulting store size for each request in time order.

    Requests can be evaluated in parallel, since a key is missing only for the first request that references it.
    """
    metro_counts = (
        get_requested_metros(requests, metros.select("code"))
        .groupBy("request_id")
        .agg(F.expr("count(*) AS metros"))
    )
    missing_counts = (
        get_requested_keys(requests, metros)
        .groupBy(F.expr("first_request AS request_id"))
        .agg(
            *columns(
                "count(*) AS missing_keys", "count(DISTINCT code) AS rebuilt_metros"
            )
        )
    )
    costs = (
        clean_requests(requests)
        .selectExpr("request_id", "requested_at", "size(years) AS years")
        .join(metro_counts, "request_id", "left")
        .join(missing_counts, "request_id", "left")
        .fillna(0)
    )
    running_totals = scan(
        materialize(costs),
        [],
        ["requested_at", "request_id"],
        {"stored": sum_before("missing_keys")},
    )
    return running_totals.selectExpr(
        "request_id",
        "metros * years AS expected_keys",
        "missing_keys",
        "rebuilt_metros",
        "rebuilt_metros * years AS rows_written",
        "stored + missing_keys AS store_rows",
    )
