"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (PODC 2004). Each candidate block
acts as a node with one score list per query. Candidates stay in their partitions, and queries are broadcast in
size-limited batches.

1. Score each block once and emit only the head (top entries) of each list, which is two entries in a large corpus.
   The k-th best score across all heads is a threshold that the true top k must reach.
2. Broadcast one threshold per query. A list can hold further top-k entries only if its entire head ranks above the
   threshold, which is true of fewer than k lists regardless of the block count. Recompute only those lists and emit
   the entries that may reach the threshold.
3. Lists are computed in float32, which only bounds each score. Rescore the remaining entries with exact integer
   arithmetic and merge them with the heads, which were rescored the same way.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from metrogauge.operators.checks import with_row_assertion
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.session import broadcast_bytes, materialize, register_module_by_value

register_module_by_value(__name__)

_BLOCK_VALUES = 1 << 21
_TILE_CELLS = 1 << 20
_REQUEST_BYTES = 24
_LONG = np.iinfo(np.int64)

# ``beyond`` is 1 or -1 if the score is above or below the int64 range; ``score`` is then clamped to that limit.
_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("query_id", "vec_id", "score", "beyond", "block"), pa.int64()),
        "ends_head": pa.bool_(),
    }
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, kept as a double so the result is exact at any magnitude."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with a null
    id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Components are floored, and shorter vectors, including empty ones, are zero-padded. Scores are exact at any
    magnitude, and the job fails only if a returned score overflows a long. Other columns are ignored, and the result
    is empty if either input is empty. ``block_rows`` only affects performance.
    """
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    (num_queries, query_dim), (num_candidates, dim) = _shape(queries), _shape(
        candidates
    )
    dim = max(query_dim, dim, 1)
    blocks = candidates.withColumn(
        "block", F.expr(f"place DIV {max(min(block_rows, _BLOCK_VALUES // dim), 1)}")
    )
    search = _TopKSearch(k, dim, num_candidates, skip_own_id)

    batch_size = max(
        broadcast_bytes(queries.sparkSession) // (8 * (dim + 2) + _REQUEST_BYTES * k), 1
    )
    query_batches = [queries]
    if num_queries > batch_size:
        numbered = materialize(scan(queries, [], ["id"], {"number": sum_before("1")}))
        query_batches = [
            numbered.where(f"number DIV {batch_size} = {n}")
            for n in range(math.ceil(num_queries / batch_size))
        ]
    results = reduce(
        DataFrame.union, (search.run(batch, blocks) for batch in query_batches)
    )
    validated = with_row_assertion(
        results,
        "beyond = 0",
        "'The score of ' || query_id || ' and ' || vec_id || ' does not fit a long'",
    )
    return validated.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop invalid rows, deduplicate by ``id`` and add ``place``, a row index that is consecutive per partition."""
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    element_type = (
        "bigint"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    valid = vectors.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    deduplicated = valid.groupBy("id").agg(
        F.expr(f"CAST(max(vector) AS ARRAY<{element_type}>) AS vector")
    )
    return materialize(
        deduplicated.withColumn("place", F.monotonically_increasing_id())
    )


def _shape(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    exact: np.ndarray
    rough: np.ndarray
    # Clamped to at least 1, so the product of two norms also bounds the components of both vectors.
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        """Build vectors from an Arrow table, sorted by id and zero-padded to ``dim``."""
        table = table.sort_by("id")
        components = np.floor(pc.list_flatten(table["vector"]).to_numpy())
        exact = np.zeros((len(table), dim), components.dtype)
        exact[
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = components
        return cls(
            table["id"].to_numpy(),
            exact,
            exact.astype(np.float32),
            np.linalg.norm(exact, axis=1).clip(1),
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(
            self.ids[rows], self.exact[rows], self.rough[rows], self.norms[rows]
        )


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    width: int
    candidates: int
    skip_own_id: bool

    def run(self, queries: DataFrame, blocks: DataFrame) -> DataFrame:
        """Run all three phases for a batch of queries that fits in one broadcast."""
        sc = queries.sparkSession.sparkContext
        queries_bc = sc.broadcast(queries.select("id", "vector").toArrow())

        def map_blocks(
            func: Callable[[_Vectors, int, pa.Table], Iterator[pa.RecordBatch]],
        ) -> DataFrame:
            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                # Floating-point overflow is safe to ignore: the score is treated as unknown until exact rescoring.
                with np.errstate(over="ignore", invalid="ignore"):
                    query_vectors = _Vectors.of(queries_bc.value, self.width)
                    for block_id, table in _reassemble_blocks(batches):
                        yield from func(query_vectors, block_id, table)

            return blocks.select("block", "id", "vector").mapInArrow(
                process_partition, from_arrow_schema(_ENTRY_SCHEMA)
            )

        def score_heads(
            query_vectors: _Vectors, block_id: int, table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            thresholds = np.full(len(query_vectors.ids), -np.inf)
            return self._entries(
                query_vectors,
                thresholds,
                block_id,
                table,
                range(self._head_length(table)),
            )

        def score_tails(
            query_vectors: _Vectors, block_id: int, table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            if len(
                block_requests := requests_bc.value.filter(
                    pc.field("block") == block_id
                )
            ):
                query_vectors = query_vectors[
                    np.searchsorted(query_vectors.ids, block_requests["query_id"])
                ]
                rank_range = range(self._head_length(table), self.k)
                yield from self._entries(
                    query_vectors,
                    np.nextafter(block_requests["cutoff"], -np.inf),
                    block_id,
                    table,
                    rank_range,
                )

        top_heads = materialize(self._best(map_blocks(score_heads)))
        kth_score = f"max(IF(rank = {self.k} AND beyond >= 0, double(score), double('-inf'))) OVER (PARTITION BY query_id)"
        lists_to_rescan = top_heads.withColumn("cutoff", F.expr(kth_score)).where(
            f"ends_head AND rank < {self.k}"
        )
        requests_bc = sc.broadcast(
            requests := lists_to_rescan.select("query_id", "block", "cutoff").toArrow()
        )
        results = (
            materialize(
                self._best(top_heads.drop("rank").union(map_blocks(score_tails)))
            )
            if len(requests)
            else top_heads
        )
        queries_bc.destroy()
        requests_bc.destroy()
        return results

    def _head_length(self, table: pa.Table) -> int:
        """Return the phase 1 head size, set well above the expected number of top-k entries in a block of this size."""
        return min(math.ceil(2 * self.k * len(table) / self.candidates) + 1, self.k)

    def _best(self, entries: DataFrame) -> DataFrame:
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY beyond DESC, score DESC, vec_id) AS rank"
        return entries.selectExpr("*", rank).where(f"rank <= {self.k:d}")

    def _entries(
        self,
        queries: _Vectors,
        thresholds: np.ndarray,
        block_id: int,
        table: pa.Table,
        rank_range: range,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's entries whose rank in the block is in ``rank_range`` and that may reach its threshold."""
        block = _Vectors.of(table, self.width)
        tile_rows = max(_TILE_CELLS // len(table), 1)
        for start in range(0, len(thresholds), tile_rows):
            query_tile = queries[start : start + tile_rows]
            rows, columns = self._contenders(
                query_tile,
                thresholds[start : start + tile_rows],
                block,
                rank_range.stop,
            )
            scores, overflow = _compute_exact_scores(query_tile, block, rows, columns)
            order, ranks = _rank_within_rows(rows, columns, ~scores, -overflow)
            arrays = [
                array[order]
                for array in (
                    query_tile.ids[rows],
                    block.ids[columns],
                    scores,
                    overflow,
                )
            ]
            entries = pa.record_batch(
                [*arrays, np.full(len(order), block_id), ranks + 1 == rank_range.stop],
                _ENTRY_SCHEMA,
            )
            yield entries.filter(
                (ranks >= rank_range.start) & (ranks < rank_range.stop)
            )

    def _contenders(
        self, queries: _Vectors, thresholds: np.ndarray, block: _Vectors, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of scores that may reach the threshold and rank in the top ``limit``."""
        lower, upper = _compute_score_bounds(queries, block)
        if len(block.ids) > limit:
            # The maxima of ``limit + 1`` segments include at least ``limit`` non-self matches, so prune below the smallest.
            starts = np.arange(limit + 1) * len(block.ids) // (limit + 1)
            thresholds = np.maximum(
                thresholds, np.maximum.reduceat(lower, starts, axis=1).min(axis=1)
            )
        rows, columns = np.divmod(
            np.flatnonzero(upper >= thresholds[:, None]), len(block.ids)
        )
        is_allowed = (queries.ids[rows] != block.ids[columns]) | (not self.skip_own_id)
        is_exact = lower[rows, columns] == upper[rows, columns]
        exact_idx = np.flatnonzero(is_allowed & is_exact)
        order, ranks = _rank_within_rows(
            rows[exact_idx],
            columns[exact_idx],
            -lower[rows[exact_idx], columns[exact_idx]],
        )
        selected_idx = np.concatenate(
            [exact_idx[order[ranks < limit]], np.flatnonzero(is_allowed & ~is_exact)]
        )
        return rows[selected_idx], columns[selected_idx]


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(block_id, table)`` for each block, merging rows that span multiple Arrow batches."""
    parts = (
        batch.filter(pc.equal(batch["block"], block_id))
        for batch in batches
        for block_id in batch["block"].unique()
    )
    for block_id, block_parts in itertools.groupby(
        parts, lambda part: part["block"][0].as_py()
    ):
        yield block_id, pa.Table.from_batches(block_parts)


def _compute_score_bounds(
    queries: _Vectors, block: _Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds for each score. Integers below 2^24 are exact in float32."""
    scores = queries.rough @ block.rough.T
    if queries.norms.max() * block.norms.max() < 2**24:
        return scores, scores
    norm_products = np.outer(queries.norms, block.norms)
    errors = np.where(
        norm_products < 2**24,
        0,
        norm_products * np.expm1((block.rough.shape[1] + 2) * 2.0**-23),
    )
    is_finite = np.isfinite(scores)
    return np.where(is_finite, scores - errors, -np.inf), np.where(
        is_finite, scores + errors, np.inf
    )


def _compute_exact_scores(
    queries: _Vectors, block: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return exact scores for the given query-candidate pairs, clamped to int64, and their overflow signs."""
    scores, overflow = np.zeros((2, len(rows)), np.int64)
    fits_int64 = queries.norms[rows] * block.norms[columns] < 2**62
    for indices in np.array_split(
        np.flatnonzero(fits_int64), len(rows) * block.exact.shape[1] // _TILE_CELLS + 1
    ):
        operands = queries.exact[rows[indices]], block.exact[columns[indices]]
        scores[indices] = np.einsum(
            "ij,ij->i", *(operand.astype(np.int64) for operand in operands)
        )
    for i in np.flatnonzero(~fits_int64):
        score = sum(
            int(a) * int(b)
            for a, b in zip(queries.exact[rows[i]], block.exact[columns[i]])
        )
        scores[i], overflow[i] = min(max(score, _LONG.min), _LONG.max), (
            score > _LONG.max
        ) - (score < _LONG.min)
    return scores, overflow


def _rank_within_rows(
    rows: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by row, then ``keys`` (last key first), and each sorted entry's rank in its row."""
    order = np.lexsort((*keys, rows))
    return order, np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
