import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from metrogauge.llm.top_k import quantize, top_k_search
from metrogauge.session import BROADCAST_BYTES_CONF, temporary_settings
from tests.llm.corpus import documents
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, rows, k):
    result = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize(
    ("block_rows", "spread"), [(1, 900), (20, 2), (50, 900), (30, 1 << 28)]
)
def test_search_matches_brute_force_with_many_duplicate_vectors(
    spark, block_rows, spread
):
    vectors = np.random.default_rng(block_rows).integers(-spread, spread, (240, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    neighbors_df = top_k_search(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, block_rows=block_rows
    )
    assert rows_of(neighbors_df) == brute_force_top_k(rows[::4], rows, 5)


def test_multi_tile_block_matches_brute_force(spark):
    vectors = np.random.default_rng(9).integers(-6, 6, (20_000, 4))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        actual = rows_of(
            top_k_search(vectors_df.filter("vec_id % 300 = 0"), vectors_df, 7)
        )
    assert actual == brute_force_top_k(rows[::300], rows, 7)


def test_queries_exceeding_broadcast_limit_are_batched(spark, tiny_tasks):
    rows = list(enumerate(np.random.default_rng(4).integers(-50, 50, (90, 6)).tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: 2000}):
        neighbors_df = top_k_search(vectors_df.filter("vec_id % 3 = 0"), vectors_df, 4)
    assert rows_of(neighbors_df) == brute_force_top_k(rows[::3], rows, 4)


def test_ranks_scores_indistinguishable_in_float32(spark):
    rows = [(0, [1 << 30, 1]), *((n, [1 << 30, n * 7 % 40]) for n in range(1, 40))]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert rows_of(
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 9, block_rows=8)
    ) == brute_force_top_k(rows[:1], rows, 9)


def test_finds_best_match_with_negative_score_and_no_maximal_component(spark):
    rows = [(0, [1, 1]), (1, [-1, -20]), (2, [-20, -1]), (3, [-6, -6])]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert rows_of(top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 1)) == [
        (0, 1, 3, -12)
    ]


def test_handles_malformed_and_duplicate_vectors(spark):
    rows = [
        (0, [0.5, -0.26]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (None, [9.0, 0.0]),
        (3, None),
    ]
    rows += [(4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0])]
    vectors_df = documents(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", 4))
    neighbors_df = top_k_search(
        vectors_df.filter("vec_id IN (0, 3, 5)"), vectors_df, 10, skip_own_id=False
    )
    assert rows_of(neighbors_df) == [(0, 1, 0, 8), (0, 2, 1, 8), (0, 3, 2, 0)]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert top_k_search(vectors_df, vectors_df, 3).count() == 0


def test_huge_components_are_scored_exactly(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [5.0, 1e16]),
        (2, [5.0, 1e13]),
        (3, [4.0, 1e300]),
        (4, [1.0, 1.0]),
        (5, [-1e30, 0.0]),
    ]
    vectors_df = documents(spark, rows, "vec_id bigint, embedding array<double>")
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", 1024))
    neighbors_df = top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 4)
    assert rows_of(neighbors_df) == [
        (0, 1, 1, 5 << 20),
        (0, 2, 2, 5 << 20),
        (0, 3, 3, 4 << 20),
        (0, 4, 4, 1 << 20),
    ]


def test_score_overflow_raises(spark):
    vectors_df = documents(spark, [(0, [1 << 40]), (1, [1 << 40])], VECTORS_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="does not fit a long"):
        top_k_search(vectors_df, vectors_df, 1).collect()
