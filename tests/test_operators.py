"""Test the generic operators against brute-force results on both the regular and hot-key code paths."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from metrogauge.operators import checks, keyed, neighbours, ordered, skew
from metrogauge.operators.components import connected_components
from metrogauge.operators.moments import sum_arrays
from metrogauge.operators.neighbours import find_nearest_neighbours
from metrogauge.session import BROADCAST_BYTES_CONF, temporary_settings
from tests.builders import make_df
from tests.support import assert_same_rows, rows_of


@pytest.fixture(params=["ordinary", "hot"])
def both_paths(request):
    if request.param == "hot":
        request.getfixturevalue("tiny_tasks")


def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None, "a", "b", "c", "d", "e"]
    return [
        (rng.choice(keys), step, rng.choice([None, *range(9)]))
        for step in rng.sample(range(500), 70)
    ]


def test_first_and_last_per_key_preserve_null_values(spark):
    df = make_df(
        spark,
        "k int, n int, v string",
        [(1, 2, "b"), (1, 1, None), (1, 1, None), (2, 5, "c"), (2, 6, None)],
    )
    assert rows_of(keyed.first_per_key(df, ["k"], ["n"])) == [(1, 1, None), (2, 5, "c")]
    assert rows_of(keyed.last_per_key(df, ["k"], ["n"], ["v"])) == [(1, "b"), (2, None)]
    assert rows_of(keyed.find_duplicate_keys(df, ["k", "n"])) == [(1, 1, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [skew.salted_join, skew.lookup_join])
def test_skew_joins_match_plain_join(spark, tiny_tasks, join, how):
    df = make_df(spark, "k string, step int, v int", skewed_rows())
    lookup_df = make_df(
        spark,
        "k string, w int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert rows_of(join(df, lookup_df, ["k"], ["step"], how)) == rows_of(
        df.join(lookup_df, "k", how)
    )


def test_find_hot_keys_returns_only_keys_above_threshold(spark, tiny_tasks):
    df = make_df(spark, "k int", [(1,)] * 5 + [(2,)] * 11)
    assert rows_of(skew.find_hot_keys(df, ["k"])) == [(2, 3)]
    assert skew.find_hot_keys(df.filter("k = 1"), ["k"]) is None


def test_all_keys_above_threshold_are_hot_including_null(spark, tiny_tasks):
    counts_df = spark.range(1500, numPartitions=2).selectExpr(
        "nullif(id, 0) AS k", "12 AS n"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 3000}):
        hot_keys = rows_of(skew.find_hot_keys_from_counts(counts_df, ["k"], "n"))
    assert hot_keys == [(None, 2), *((key, 2) for key in range(1, 1500))]
    # With 8 shuffle partitions, each key is only a small fraction of a task's rows, so none is hot.
    assert skew.find_hot_keys_from_counts(counts_df, ["k"], "n") is None


def test_hot_null_key_is_sharded(spark, tiny_tasks):
    df = make_df(spark, "k int", [(None,)] * 11 + [(1,)])
    assert set(rows_of(skew.with_shard_counts(df, skew.find_hot_keys(df, ["k"])))) == {
        (None, 3),
        (1, 1),
    }


def test_wide_rows_over_byte_limit_are_not_broadcastable(spark):
    wide_df = spark.range(3).selectExpr("id", "array_repeat('title', 1000) AS titles")
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: 10_000}):
        assert skew.is_broadcastable(wide_df.select("id"))
        assert not skew.is_broadcastable(wide_df)


def test_scan_numbers_duplicate_hot_key_rows_sequentially(spark, tiny_tasks):
    df = make_df(spark, "k int, step int", [(None, 1)] * 40)
    numbered_df = ordered.scan(df, ["k"], ["step"], {"before": ordered.sum_before("1")})
    assert rows_of(numbered_df, "before") == [(n,) for n in range(40)]


@pytest.mark.parametrize(
    ("group", "slice_by"), [(["k"], None), ([], None), (["k"], "step DIV 20")]
)
def test_scan_matches_brute_force(spark, both_paths, group, slice_by):
    rows = sorted(skewed_rows(), key=lambda row: row[1])
    expected = []
    for key, step, value in rows:
        group_rows = [row for row in rows if not group or row[0] == key]
        prior_values = [v for _, s, v in group_rows if s < step and v is not None]
        prev_step = max((s for _, s, _ in group_rows if s < step), default=None)
        next_step = min((s for _, s, _ in group_rows if s > step), default=None)
        expected.append(
            (
                key,
                step,
                value,
                prev_step,
                next_step,
                sum(prior_values),
                max(prior_values, default=None),
            )
        )
    scan_columns = {
        "before": ordered.previous("step"),
        "after": ordered.next_value("step"),
        "sum": ordered.sum_before("v"),
        "max": ordered.max_before("v"),
    }
    result_df = ordered.scan(
        make_df(spark, "k string, step int, v int", rows),
        group,
        ["step"],
        scan_columns,
        slice_by,
    )
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_of_chain_star_and_cycle(spark, both_paths):
    chain = random.Random(1).sample(range(100, 1000), 60)
    edges = [
        *itertools.pairwise(chain),
        *((0, leaf) for leaf in range(1, 30)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges += [(50, 50), (1, 0), (0, 1)]
    components = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2, -3},
        set(range(30)),
        set(chain),
    ]
    assert all(label in members for label, members in components.items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).count() == 0


def make_similarity_case(spark, count, rare_terms=0):
    rng = np.random.default_rng(5)
    vectors = rng.integers(1, 1000, (count, 7)) * (rng.random((count, 7)) < 0.5)
    vectors[::3] = np.outer(np.arange(1, len(vectors[::3]) + 1), [1, 2, 0, 0, 3, 0, 0])
    vectors[vectors.sum(axis=1) == 0, 6] = 1
    vectors = np.hstack(
        [
            vectors,
            rng.integers(1, 50, (count, rare_terms))
            * (np.arange(count) % 4 == 1)[:, None],
        ]
    )
    entries = [
        (int(i), f"term {j}", int(vectors[i, j])) for i, j in zip(*np.nonzero(vectors))
    ]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return make_df(spark, "id bigint, term string, weight bigint", entries), np.round(
        normalized @ normalized.T, 12
    )


@pytest.mark.parametrize(
    ("count", "rare_terms"), [(0, 0), (1, 0), (3, 0), (150, 0), (20, 700)]
)
def test_nearest_neighbours_match_brute_force_with_collinear_vectors(
    spark, both_paths, count, rare_terms
):
    entries_df, similarities = make_similarity_case(spark, count, rare_terms)
    expected = []
    for vector_id, scores in enumerate(similarities):
        nearest = sorted(
            (other for other in range(count) if other != vector_id),
            key=lambda other: -scores[other],
        )[:4]
        expected += [
            (vector_id, rank, other, scores[other])
            for rank, other in enumerate(nearest, 1)
        ]
    assert_same_rows(find_nearest_neighbours(entries_df, 4).collect(), expected)


def test_nearest_neighbour_comparisons_scale_roughly_linearly(spark, monkeypatch):
    original_compare = neighbours._compare
    comparisons = []

    def compare_spy(groups, vectors, k):
        comparisons[-1] += (
            groups.groupBy("group")
            .count()
            .selectExpr("sum(count * (count - 1))")
            .first()[0]
        )
        return original_compare(groups, vectors, k)

    monkeypatch.setattr(neighbours, "_compare", compare_spy)
    for count in (400, 4000):
        entries_df, similarities = make_similarity_case(spark, count)
        comparisons.append(0)
        actual, fourth_best = (
            find_nearest_neighbours(entries_df, 4).collect(),
            np.sort(similarities, axis=1)[:, -5],
        )
        assert len(actual) == count * 4
        assert (
            np.mean([row.similarity >= fourth_best[row.id] - 1e-9 for row in actual])
            > 0.95
        )
    assert comparisons[1] <= 15 * comparisons[0]


def test_sum_arrays_aggregates_across_partitions(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].sum()])

    assert sum_arrays(
        spark.range(5, numPartitions=8), count_and_sum, (2,)
    ).tolist() == [5, 10]
    assert sum_arrays(spark.range(0), count_and_sum, (2,)).tolist() == [0, 0]


def test_data_quality_checks_raise_or_log(spark, caplog):
    df = make_df(spark, "code int", [(2,), (1,)])
    with pytest.raises(checks.DataError, match=r"lack the columns \['Code'\]"):
        checks.require_columns(df, ["Code"], "rows")
    with pytest.raises(checks.DataError, match="Found 2 strays"):
        checks.require_empty(df, "strays")
    with pytest.raises(SparkRuntimeException, match="too high"):
        checks.with_row_assertion(df, "code < 2", "'too high'").count()
    assert checks.log_findings(df, "strays") == 2
    assert 'Found 2 strays, such as {"code":1}' in caplog.text
