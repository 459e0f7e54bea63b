"""Approximate nearest neighbours by cosine similarity, with a bounded number of comparisons per vector.

Random projection trees generate the initial candidates: each tree sorts the vectors by a random hyperplane
hash and groups consecutive vectors into leaves. The neighbour lists are then refined with NN-Descent
(Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures",
WWW 2011): a neighbour's neighbour is probably a neighbour too, so each vector's neighbours are compared
pairwise. All comparisons run within small groups, and all returned similarities are exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.moments import sum_arrays
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.skew import salted_join
from metrogauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

_NUM_TREES = 8
_LEAF_SIZE = 64

# Size of each vector's candidate pool during the search, as a multiple of k.
_POOL_FACTOR = 3

# NN-Descent stops once an iteration improves the neighbours of at most this fraction of the vectors.
_CONVERGENCE_THRESHOLD = 0.05

# Maximum number of vectors per projection and terms per matrix multiplication within a task.
_BLOCK_SIZE = 2048
_TERM_BLOCK_SIZE = 256

# Round similarities to this many decimals so that identical vectors tie regardless of partitioning.
_DECIMALS = 12


def find_nearest_neighbours(entries: DataFrame, k: int) -> DataFrame:
    """Return approximate ``k`` nearest neighbours as ``id``, ``rank``, ``neighbour`` and ``similarity``.

    ``entries`` has one row per ``id`` and ``term`` with a positive ``weight``. Every vector gets ``k`` neighbours,
    or all other vectors if there are fewer. Ties between candidates are broken by the lower id.
    """
    pairs = F.expr(
        "sort_array(collect_list(struct(xxhash64(term) AS terms, double(weight) AS weights))) AS pairs"
    )
    vectors = materialize(
        _l2_normalize(
            entries.groupBy("id")
            .agg(pairs)
            .select("id", "pairs.terms", "pairs.weights")
        )
    )
    num_vectors = vectors.count()
    pool_size = _POOL_FACTOR * k

    neighbours = materialize(
        _best(
            _compare(
                _assign_leaves(vectors, num_vectors, max(_LEAF_SIZE, 2 * k + 2)),
                vectors,
                pool_size,
            ),
            pool_size,
        )
    )
    while True:
        previous = neighbours
        candidates = _compare(
            _build_neighbourhoods(neighbours, pool_size), vectors, pool_size
        )
        neighbours = materialize(
            _best(neighbours.drop("rank").union(candidates), pool_size)
        )
        improved = (
            _sum_top_k_similarity(neighbours, k, "new")
            .join(_sum_top_k_similarity(previous, k, "old"), "id")
            .where("new > old + 1e-9")
        )
        if improved.count() <= _CONVERGENCE_THRESHOLD * num_vectors:
            return neighbours.where(f"rank <= {k:d}")


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale ``weights`` to unit length, rounding so that scalar multiples of a vector normalize identically."""
    norm_expr = (
        "sqrt(aggregate(weights, 0D, (so_far, weight) -> so_far + weight * weight))"
    )
    scale_expr = f"(weight, length) -> rint(weight / length * 1e{_DECIMALS + 2}) / 1e{_DECIMALS + 2}"
    return vectors.withColumn(
        "weights",
        F.expr(
            f"zip_with(weights, array_repeat({norm_expr}, size(weights)), {scale_expr})"
        ),
    )


def _assign_leaves(vectors: DataFrame, num_vectors: int, leaf_size: int) -> DataFrame:
    """Assign each ``id`` to one leaf (``group``) per tree. Leaves stay balanced even with duplicate vectors."""
    # All vectors lie in the non-negative orthant, so center the hyperplanes on the mean for a roughly even split.
    middle = sum_arrays(vectors, _sum_projections, (_NUM_TREES * 64,)) / max(
        num_vectors, 1
    )
    paths = materialize(
        vectors.mapInPandas(
            partial(_compute_hyperplane_hashes, middle),
            "id bigint, tree bigint, path bigint",
        )
    )
    ranked = scan(paths, ["tree"], ["path", "id"], {"place": sum_before("1")})
    num_leaves = math.ceil(num_vectors / leaf_size)
    return ranked.selectExpr(
        f"tree * {num_leaves} + place * {num_leaves} DIV {max(num_vectors, 1)} AS group",
        "id",
    )


def _build_neighbourhoods(neighbours: DataFrame, pool_size: int) -> DataFrame:
    """Build one ``group`` per vector from the vector itself, its neighbours and its closest reverse neighbours."""
    reverse_neighbours = _best(
        neighbours.selectExpr("neighbour AS id", "id AS neighbour", "similarity"),
        pool_size,
    )
    return (
        neighbours.union(reverse_neighbours)
        .selectExpr("id AS group", "explode(array(id, neighbour)) AS id")
        .distinct()
    )


def _compare(groups: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each vector's top ``k`` neighbours within each of its groups."""
    members = salted_join(groups, vectors, ["id"], ["group"])
    grouped = members.groupBy("group").agg(
        F.expr("sort_array(collect_list(struct(id, terms, weights))) AS members")
    )
    grouped = grouped.select("members.id", "members.terms", "members.weights")
    return grouped.mapInPandas(
        partial(_search_within_groups, k),
        "id bigint, neighbour bigint, similarity double",
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY similarity DESC, neighbour) AS rank"
    deduplicated = candidates.groupBy("id", "neighbour").agg(
        F.expr("max(similarity) AS similarity")
    )
    return deduplicated.selectExpr("id", rank_expr, "neighbour", "similarity").where(
        f"rank <= {k:d}"
    )


def _sum_top_k_similarity(neighbours: DataFrame, k: int, name: str) -> DataFrame:
    return (
        neighbours.where(f"rank <= {k:d}")
        .groupBy("id")
        .agg(F.sum("similarity").alias(name))
    )


# The functions below run on executors.


def _search_within_groups(
    k: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for block in _iter_blocks(batches):
        results = []
        for ids, terms, weights in block.itertuples(index=False):
            dot_products = sum(
                matrix @ matrix.T for _, matrix in _iter_dense_slices(terms, weights)
            )
            similarities = np.round(dot_products, _DECIMALS)
            np.fill_diagonal(similarities, -np.inf)
            top_indices = np.argsort(-similarities, axis=1, kind="stable")[
                :, : min(k, len(ids) - 1)
            ]
            scores = np.take_along_axis(similarities, top_indices, axis=1)
            results.append(
                (
                    np.repeat(ids, top_indices.shape[1]),
                    ids[top_indices].ravel(),
                    scores.ravel(),
                )
            )
        yield pd.DataFrame(
            dict(
                zip(
                    ("id", "neighbour", "similarity"),
                    map(np.concatenate, zip(*results)),
                )
            )
        )


def _compute_hyperplane_hashes(
    middle: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield a hash per vector and tree, with each bit indicating which side of a hyperplane the vector is on."""
    for block in _iter_blocks(batches):
        paths = (
            np.packbits(_compute_random_projections(block) > middle)
            .view(">i8")
            .astype(np.int64)
        )
        ids = np.repeat(block["id"].to_numpy(), _NUM_TREES)
        yield pd.DataFrame(
            {
                "id": ids,
                "tree": np.tile(np.arange(_NUM_TREES), len(block)),
                "path": paths,
            }
        )


def _sum_projections(batch: pd.DataFrame) -> np.ndarray:
    return sum(
        _compute_random_projections(block).sum(axis=0)
        for block in _iter_blocks([batch])
    )


def _compute_random_projections(block: pd.DataFrame) -> np.ndarray:
    """Project each vector onto 64 random sign vectors per tree. Each term's signs come from its hash bits."""
    projections = np.zeros((len(block), _NUM_TREES * 64))
    for terms, matrix in _iter_dense_slices(block["terms"], block["weights"]):
        hashes = pd.util.hash_array((terms[:, None] ^ np.arange(_NUM_TREES)).ravel())
        projections += matrix @ (
            np.unpackbits(hashes.view(np.uint8)).reshape(len(terms), -1) - 0.5
        )
    return projections


def _iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from (
            batch.iloc[start : start + _BLOCK_SIZE]
            for start in range(0, len(batch), _BLOCK_SIZE)
        )


def _iter_dense_slices(
    terms: pd.Series, weights: pd.Series
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Densify sparse vectors one block of terms at a time, yielding ``(terms, matrix)`` pairs."""
    row_indices = np.repeat(np.arange(len(terms)), list(map(len, terms)))
    vocabulary, col_indices = np.unique(
        np.concatenate(list(terms)), return_inverse=True
    )
    values = np.concatenate(list(weights))
    order = np.argsort(col_indices)
    starts = np.arange(0, len(vocabulary), _TERM_BLOCK_SIZE)
    for start, entry_indices in zip(
        starts, np.split(order, np.searchsorted(col_indices[order], starts[1:]))
    ):
        block_terms = vocabulary[start : start + _TERM_BLOCK_SIZE]
        matrix = np.zeros((len(terms), len(block_terms)))
        matrix[row_indices[entry_indices], col_indices[entry_indices] - start] = values[
            entry_indices
        ]
        yield block_terms, matrix
