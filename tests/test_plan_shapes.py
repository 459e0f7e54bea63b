"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from metrogauge import Study
from metrogauge.catalog import get_all_queries
from metrogauge.metrics.wages import wage_panel
from metrogauge.operators.moments import tree_sum
from metrogauge.plans.lake import import_wage_rows
from metrogauge.session import temporary_settings
from metrogauge.sources.folders import read_wage_folder
from tests.builders import metros, table, wage_row, write_files
from tests.support import get_dataset_path


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning the physical plan of a DataFrame or named query, with auto-broadcast disabled."""

    def explain(query):
        (
            get_all_queries()[query](spark, get_dataset_path("sf0.001"))
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with temporary_settings(spark, settings):
        yield explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("quarterly_wages", 2),
        ("monthly_permits", 2),
        ("annual_metrics", 5),
        ("pressure_streaks", 5),
        ("cumulative_metrics", 5),
        ("quarterly_pressure", 5),
        ("permit_seasonal_adjustment", 3),
        ("permit_forecast", 3),
        ("permit_regime_breaks", 3),
        ("industry_annual_wages", 2),
        ("wage_csv_scan", 1),
    ],
)
def test_core_queries_are_native_parallel_and_within_shuffle_limit(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)
    assert plan.count("Exchange") <= shuffles


def test_annual_metrics_pushes_down_totals_filter_and_prunes_columns(plan_of):
    (wage_scan,) = [
        line
        for line in plan_of("annual_metrics").splitlines()
        if "wage_rows.parquet" in line
    ]
    assert "EqualTo(agglvl_code,40)" in wage_scan
    assert "industry_code" not in wage_scan


@pytest.mark.parametrize("name", ["metros_by_state", "industry_growth_leaders"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_wage_panel_prunes_lake_partitions_to_study_quarters(spark, warehouse, plan_of):
    import_wage_rows(
        warehouse.wage_lake, table(spark, "wage_rows", [wage_row(1, 2020, 1, 5)])
    )
    plan = plan_of(
        wage_panel(Study(metros(spark, 1), [2020], [3]), warehouse.wage_lake.read())
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2020\)[^\]]*= 3\)", plan)


@pytest.mark.parametrize("name", ["permit_csv_scan", "csv_shape_audit"])
def test_only_large_files_are_repartitioned(plan_of, name):
    _, shuffle_subplan = plan_of(name).split("Exchange hashpartitioning")
    assert re.search(r"octet_length\(csv_text#\d+\), 0\) > ", shuffle_subplan)
    assert not re.search(r"octet_length\(csv_text#\d+\), 0\) <= ", shuffle_subplan)


def test_file_listing_runs_on_executors(spark, tmp_path, plan_of):
    plan = plan_of(
        read_wage_folder(spark, write_files(tmp_path, {"C1001_2020_1.csv": ""}))
    )
    assert re.search("MapInArrow.*Range", plan, re.S)
    assert not re.search("LocalTableScan|ExistingRDD|FileScan", plan)


def test_tree_sum_aggregates_in_two_levels(spark, plan_of):
    assert (
        plan_of(
            tree_sum(spark.range(9).selectExpr("array(double(id)) AS total"))
        ).count("Exchange")
        == 2
    )


def test_metros_by_code_does_not_repeat_lookup_join(plan_of):
    assert "Join" not in plan_of("metros_by_code")
