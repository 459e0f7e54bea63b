"""Find 64-bit fingerprints within a given Hamming distance of each other, using multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (CVPR 2012). Fingerprints
are split into segments, with one hash table per segment. Two fingerprints within the maximum distance must be within
a much smaller radius in at least one segment, so it is enough to probe the small Hamming ball around each
segment's value and verify the full distance of each candidate.

Each hash bucket is split into cells of bounded size, and probes are issued per cell rather than per fingerprint. This
distributes a skewed bucket's cell pairs (tiles) across tasks, each of which emits a spanning forest, not all pairs.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.skew import (
    lookup_join,
    find_hot_keys_from_counts,
    sharded_join,
)
from metrogauge.session import materialize, register_module_by_value, shuffle_partitions

register_module_by_value(__name__)

# Approximate cost of shuffling one probe, measured in fingerprint comparisons.
_PROBE_COST = 100
# Tiles with up to this many comparisons are prefiltered in the join and dropped if they contain no match.
_SMALL_TILE = 256
_MAX_BUFFERED_EDGES = 1 << 20


@dataclass(frozen=True)
class Segment:
    shift: int
    bits: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits."""
        bit_combinations = (
            itertools.combinations(range(self.bits), count)
            for count in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in flipped)
            for flipped in itertools.chain.from_iterable(bit_combinations)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the search cost per fingerprint, assuming a uniform distribution."""
        num_probes = sum(
            math.comb(self.bits, count) for count in range(self.radius + 1)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**self.bits)


def split_fingerprint(segment_count: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into segments whose ``radius + 1`` values sum to over ``max_distance``, so no match is missed."""
    bounds = [64 * i // segment_count for i in range(segment_count + 1)]
    radii = [(max_distance + 1 + i) // segment_count - 1 for i in range(segment_count)]
    segments = [
        Segment(low, high - low, radius)
        for (low, high), radius in zip(itertools.pairwise(bounds), radii)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def choose_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost layout among those with few enough segments to use Hamming ball probing.

    One segment per differing bit would need only exact lookups, but its few buckets grow linearly with the corpus.
    """
    layouts = [
        split_fingerprint(count, max_distance)
        for count in range(2, max(max_distance // 2, 1) + 2)
    ]
    return min(
        layouts,
        key=lambda layout: sum(segment.cost(num_fingerprints) for segment in layout),
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    cell_size: int = 1024,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    The input is read more than once, so it should be cheap to scan. ``segment_count`` and ``cell_size`` affect only
    performance; the default segment count minimises the estimated cost for the number of fingerprints.
    """
    if segment_count:
        segments = split_fingerprint(segment_count, max_distance)
    else:
        segments = choose_segments(fingerprints.count(), max_distance)

    values_sql = ", ".join(
        f"shiftrightunsigned(fingerprint, {s.shift}) & {(1 << s.bits) - 1}L"
        for s in segments
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({values_sql})) AS (segment, value)"
    )
    bucket_cols = ["segment", "value"]
    large_buckets = materialize(
        entries.groupBy(*bucket_cols)
        .agg(F.expr("count(*) AS n"))
        .filter(f"n > {cell_size:d}")
    )
    cell_id = F.expr(
        f"coalesce(pmod(xxhash64(fingerprint), ceil(n / {cell_size:d})), 0) AS cell"
    )
    with_counts = lookup_join(
        entries, large_buckets, bucket_cols, ["fingerprint"], "left"
    )
    cells = materialize(
        with_counts.groupBy(*bucket_cols, cell_id).agg(
            F.expr("collect_list(fingerprint) AS stored")
        )
    )

    # Hamming distance is symmetric, so each cell probes only values less than or equal to its own.
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in segment.ball())})"
        for segment in segments
    )
    flip_expr = f"explode(array({masks_sql})[segment]) AS flip"
    probes = cells.selectExpr(
        "segment", "value AS own_value", "cell AS own_cell", "stored AS own", flip_expr
    )
    probes = (
        probes.withColumn("value", F.expr("own_value ^ flip"))
        .filter("value <= own_value")
        .drop("flip")
    )
    tiles = sharded_join(
        probes,
        cells,
        bucket_cols,
        ["own_value", "own_cell"],
        find_hot_keys_from_counts(large_buckets, bucket_cols, "n"),
    )
    has_match = f"exists(own, a -> exists(stored, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance:d}))"
    tiles = tiles.filter("value < own_value OR cell <= own_cell")
    tiles = tiles.filter(f"size(own) * size(stored) > {_SMALL_TILE} OR {has_match}")

    # Use an explicit partition count because tiles are small in bytes but expensive to process.
    repartitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession),
        *bucket_cols,
        "cell",
        "own_value",
        "own_cell",
    )
    return repartitioned.select("own", "stored").mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, buffer_size = [], 0
    for batch in batches:
        for queries, candidates in zip(batch["own"], batch["stored"]):
            queries = queries.values.to_numpy()
            candidates = candidates.values.to_numpy()
            rows, cols = np.nonzero(
                np.bitwise_count((queries[:, None] ^ candidates).view(np.uint64))
                <= max_distance
            )
            edge_buffer.append(np.stack([queries[rows], candidates[cols]]))
            # Each array has a memory overhead of about eight edges.
            buffer_size += len(rows) + 8
            if buffer_size >= _MAX_BUFFERED_EDGES:
                yield _spanning_forest(np.hstack(edge_buffer))
                edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield _spanning_forest(np.hstack(edge_buffer))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) edge array to one edge from each non-root node to the minimum node of its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
