"""Test each query that has reference SQL against it, on realistic data and on edge-case data with hot keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metrogauge.catalog import get_all_queries
from metrogauge.session import BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF
from metrogauge.sql_text import load_sql, find_sql_files
from tests.support import assert_matches_sql, get_dataset_path

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dataset):
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""
    stress_session = spark.newSession()
    stress_session.conf.set(ROWS_PER_TASK_CONF, 5)
    stress_session.conf.set(BROADCAST_ROWS_CONF, 5)
    stress_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    inputs = {
        "realistic": (spark, get_dataset_path("sf0.01")),
        "odd": (stress_session, odd_dataset),
    }

    def compare(name, data):
        session, data_dir = inputs[data]
        assert_matches_sql(QUERIES[name](session, data_dir), load_sql(name), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & find_sql_files().keys()))
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
