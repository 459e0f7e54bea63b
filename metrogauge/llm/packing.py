"""Hierarchical multi-length packing of documents into training sequences.

See Yao et al., "Hierarchical balance packing: towards efficient supervised fine-tuning for long-context LLM"
(2025). Short documents waste attention compute in long windows, so packing uses several context sizes (tiers):

1. Assign each document to the smallest tier that fits it. Split longer documents into windows of the largest tier.
2. Pack each tier, largest first, with its own documents using best fit.
3. Fill the remaining space from smaller tiers. A document is split to fill a gap only if nothing fits whole.
4. Group each tier's sequences into steps of similar attention cost and balance them across the training ranks.

Documents are tokenized map-side, and the windows are hash-partitioned into shards in the only large shuffle. Each
shard is a random sample of bounded size, regardless of sources and lengths, and is packed independently. Windows of
rows with a few duplicates, such as a mixture's repeats, land in the same shard, where they are numbered and packed
separately.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrogauge.llm.batches import (
    concatenated_ranges,
    iter_chunk_slices,
    use_small_batches,
)
from metrogauge.llm.documents import with_row_key, text_or_empty
from metrogauge.llm.tokens import Encoder, Vocabulary, WordRules
from metrogauge.operators.skew import skew_aware_anti_join, skew_aware_semi_join
from metrogauge.session import materialize, register_module_by_value, shuffle_partitions

register_module_by_value(__name__)

_CHUNK_BYTES = 1 << 19
_SHARDS_PER_TASK = 16
# More identical rows than this would skew their shards, so they get copy numbers before sharding.
_FEW_COPIES = 8
_WINDOW_SCHEMA = "doc_id bigint, copy bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
_PIECE_SCHEMA = f"{_WINDOW_SCHEMA}, sequence_id bigint, offset bigint, tier bigint, step_id bigint, rank bigint"


@dataclass(frozen=True)
class PackingLayout:
    # Context sizes, in ascending order.
    tiers: tuple[int, ...] = (256, 512, 1024)
    # Number of data-parallel ranks, and tokens per rank per step. Each step uses a single tier.
    ranks: int = 8
    rank_tokens: int = 2048
    # Upper bound on the average number of windows per shard.
    shard_windows: int = 8192

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("The tiers must be positive and rising.")
        if self.rank_tokens < self.tiers[-1] or min(self.ranks, self.shard_windows) < 1:
            raise ValueError(
                "A shard needs a window, a step needs a rank, and a rank must hold the largest tier."
            )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    layout: PackingLayout = PackingLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append the end token and pack into sequences. Every token is in exactly one piece.

    Returns one row per piece with ``doc_id``, ``copy``, ``doc_tokens``, its ``start`` in the document, its ``length``
    and its token ``ids`` as little-endian uint32. The piece is at ``offset`` in ``sequence_id``, which has context size
    ``tier`` and is assigned to ``rank`` in step ``step_id``. Sequence and step ids are unique but not consecutive. Per
    shard and duplicate index, only the last sequence may need padding, and only each tier's last step may be partial.

    Null or empty text produces only the end token, and text is never truncated. Rows that share an id, including null,
    are separate documents, numbered from 0 in ``copy``. The result depends only on the input rows.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    window_size = layout.tiers[-1]
    use_small_batches(spark)
    doc_key = F.struct(F.col(id_col).cast("bigint").alias("id"))
    numbered_docs, max_windows = _assign_copy_numbers(
        docs.select(doc_key.alias("name"), text_or_empty(text_col).alias("text")),
        window_size,
    )
    num_shards = math.ceil(max_windows / layout.shard_windows)
    num_tasks = max(
        min(num_shards, shuffle_partitions(spark)),
        math.ceil(num_shards / _SHARDS_PER_TASK),
    )

    tokenizer_json = vocabulary.definition()
    max_token_id = max(
        vocabulary.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    shuffle_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    rules = WordRules.of(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, rules, vocabulary.end_id)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids, token_counts = encoder.encode(batch["text"][chunk_slice])
                yield _split_into_windows(
                    batch[chunk_slice],
                    token_ids.astype(shuffle_dtype),
                    token_counts,
                    window_size,
                )
        del encoder
        pa.default_memory_pool().release_unused()

    def pack(windows: pa.Table) -> pa.Table:
        return _pack_shard(windows, layout, shuffle_dtype)

    windows = numbered_docs.mapInArrow(tokenize, _WINDOW_SCHEMA).withColumn(
        "lot", F.xxhash64("doc_id", "copy", "start")
    )
    sharded_windows = windows.withColumn("shard", F.pmod("lot", num_shards)).withColumn(
        "task", F.expr(f"int(shard % {num_tasks})")
    )
    return (
        sharded_windows.repartitionById(num_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` zero-padded to the tier size and its piece ``boundaries``.

    ``pieces`` is the output of ``pack_documents``, where only ``doc_id`` can be null and pieces never overlap. Row size
    is bounded by the tier, regardless of document length. Other columns are ignored, and empty input returns no rows.
    """
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "rank").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces")
    )
    return sequences.withColumns(
        {
            "boundaries": F.expr(
                "transform(pieces, piece -> piece.offset + piece.length)"
            ),
            "ids": F.expr(
                "rpad(aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids)), CAST(4 * tier AS INT))"
            ),
        }
    ).drop("pieces")


def _assign_copy_numbers(docs: DataFrame, window_size: int) -> tuple[DataFrame, int]:
    """Return rows of ``doc_id``, ``copy`` and ``text``, and an upper bound on the number of windows.

    Only rows whose id has multiple distinct texts, or more than ``_FEW_COPIES`` rows, are shuffled for numbering.
    Smaller groups of duplicates keep copy 0 until their shard is packed.
    """
    id_stats = materialize(
        docs.groupBy("name").agg(
            # A token covers at least one byte.
            F.expr(f"sum(octet_length(text) DIV {window_size} + 1) AS windows"),
            F.expr(
                f"count(*) > {_FEW_COPIES} OR min(xxhash64(text)) < max(xxhash64(text)) AS is_crowded"
            ),
        )
    )
    max_windows, needs_numbering = id_stats.selectExpr(
        "coalesce(sum(windows), 1)", "bool_or(is_crowded)"
    ).first()
    passthrough_exprs = "name.id AS doc_id", "0L AS copy", "text"
    if not needs_numbering:
        return docs.selectExpr(*passthrough_exprs), max_windows
    keys_to_number = id_stats.filter("is_crowded").select("name")
    numbered_docs = with_row_key(
        skew_aware_semi_join(docs, keys_to_number, ["text"]), "name.id"
    ).selectExpr("key.id", "key.copy", "row.text")
    return (
        skew_aware_anti_join(docs, keys_to_number, ["text"])
        .selectExpr(*passthrough_exprs)
        .union(numbered_docs),
        max_windows,
    )


def _to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``token_ids`` into consecutive slices of the given ``lengths``, as an Arrow binary array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * token_ids.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _split_into_windows(
    docs: pa.RecordBatch,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    windows_per_doc = -(-token_counts // window_size)
    doc_indices = np.repeat(np.arange(len(token_counts)), windows_per_doc)
    starts = (
        concatenated_ranges(np.zeros_like(token_counts), windows_per_doc) * window_size
    )
    lengths = np.minimum(token_counts[doc_indices] - starts, window_size)
    columns = {name: docs[name].take(doc_indices) for name in ("doc_id", "copy")}
    return pa.record_batch(
        {
            **columns,
            "doc_tokens": token_counts[doc_indices],
            "start": starts,
            "length": lengths,
            "ids": _to_binary_array(token_ids, lengths),
        }
    )


class _Piece(NamedTuple):
    """A slice of ``length`` tokens, starting at offset ``skip``, of the window at index ``row``."""

    row: int
    skip: int
    length: int


class _PiecePool:
    """The pending pieces of one tier, indexed by length."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._pieces: dict[int, list[_Piece]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def add(self, piece: _Piece) -> None:
        if not self._pieces[piece.length]:
            bisect.insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def has_fit(self, capacity: int) -> bool:
        return bool(self._lengths) and self._lengths[0] <= capacity

    def take(self, capacity: int) -> _Piece:
        """Pop the longest piece that fits in ``capacity``. If none fits, split the shortest and return its prefix."""
        index = max(bisect.bisect_right(self._lengths, capacity) - 1, 0)
        piece = self._pieces[self._lengths[index]].pop()
        if not self._pieces[piece.length]:
            del self._lengths[index]
        if piece.length <= capacity:
            return piece
        self.add(_Piece(piece.row, piece.skip + capacity, piece.length - capacity))
        return piece._replace(length=capacity)


def _fill_tier(context_size: int, pools: list[_PiecePool]) -> Iterator[list[_Piece]]:
    """Pack the first pool into sequences of ``context_size``, filling gaps from the remaining, smaller-tier pools."""
    while pools[0]:
        sequence, capacity = [], context_size
        while capacity and (nonempty_pools := [pool for pool in pools if pool]):
            source_pool = next(
                (pool for pool in nonempty_pools if pool.has_fit(capacity)),
                nonempty_pools[0],
            )
            sequence.append(source_pool.take(capacity))
            capacity -= sequence[-1].length
        yield sequence


def _attention_cost(sequence: list[_Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def _assign_steps_and_ranks(
    sequences: Iterator[list[_Piece]], sequences_per_rank: int, num_ranks: int
) -> Iterator[list[tuple[int, list[_Piece]]]]:
    """Yield steps of (rank, sequence) pairs of similar cost. Ranks are assigned in zigzag order to balance the load."""
    sorted_sequences = sorted(sequences, key=_attention_cost, reverse=True)
    rank_order = [*range(num_ranks), *reversed(range(num_ranks))] * sequences_per_rank
    for start in range(0, len(sorted_sequences), sequences_per_rank * num_ranks):
        yield list(
            zip(
                rank_order,
                sorted_sequences[start : start + sequences_per_rank * num_ranks],
            )
        )


def _place_pieces(
    doc_tokens: np.ndarray,
    lengths: np.ndarray,
    duplicate_indices: np.ndarray,
    layout: PackingLayout,
) -> np.ndarray:
    """Return the placement of each piece as (row, skip, length, sequence, offset, tier, step, rank)."""
    pools_by_duplicate = [
        [_PiecePool() for _ in layout.tiers] for _ in range(duplicate_indices.max() + 1)
    ]
    tier_indices = np.searchsorted(layout.tiers[:-1], doc_tokens)
    for row, (duplicate_index, tier_index, length) in enumerate(
        zip(duplicate_indices.tolist(), tier_indices.tolist(), lengths.tolist())
    ):
        pools_by_duplicate[duplicate_index][tier_index].add(_Piece(row, 0, length))

    placements, sequence_index, step_index = [], 0, 0
    for pools, (level, tier) in itertools.product(
        pools_by_duplicate, reversed(list(enumerate(layout.tiers)))
    ):
        for step in _assign_steps_and_ranks(
            _fill_tier(tier, pools[level::-1]), layout.rank_tokens // tier, layout.ranks
        ):
            for rank, sequence in step:
                offset = 0
                for piece in sequence:
                    placements.append(
                        (*piece, sequence_index, offset, tier, step_index, rank)
                    )
                    offset += piece.length
                sequence_index += 1
            step_index += 1
    return np.array(placements, np.int64)


def _count_preceding_duplicates(windows: pa.Table) -> np.ndarray:
    """Return each window's zero-based index among its duplicates. ``windows`` must be sorted."""
    keys = zip(*(windows[name].to_pylist() for name in ("doc_id", "copy", "start")))
    return np.array(
        [
            duplicate_index
            for _, duplicates in itertools.groupby(keys)
            for duplicate_index, _ in enumerate(duplicates)
        ]
    )


def _pack_shard(
    windows: pa.Table, layout: PackingLayout, token_dtype: np.dtype
) -> pa.Table:
    sort_order = pc.sort_indices(
        windows, [(name, "ascending") for name in ("lot", "doc_id", "copy", "start")]
    )
    token_buffers = windows["ids"]
    windows = windows.drop_columns("ids").take(sort_order)
    duplicate_indices = _count_preceding_duplicates(windows)
    placements = _place_pieces(
        windows["doc_tokens"].to_numpy(),
        windows["length"].to_numpy(),
        duplicate_indices,
        layout,
    )
    rows, skips, lengths, sequences, offsets, tiers, steps, ranks = (
        np.ascontiguousarray(placements.T)
    )

    token_ids = np.empty(lengths.sum(), "<u4")
    for piece, source_row, skip in zip(
        np.split(token_ids, np.cumsum(lengths)),
        sort_order.take(rows).to_pylist(),
        skips.tolist(),
    ):
        piece[:] = np.frombuffer(
            token_buffers[source_row].as_buffer(),
            token_dtype,
            len(piece),
            skip * token_dtype.itemsize,
        )
    base_id = windows["shard"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": windows["doc_id"].take(rows),
            "copy": (windows["copy"].to_numpy() + duplicate_indices)[rows],
            "doc_tokens": windows["doc_tokens"].take(rows),
            "start": windows["start"].to_numpy()[rows] + skips,
            "length": lengths,
            "ids": _to_binary_array(token_ids, lengths),
            "sequence_id": base_id + sequences,
            "offset": offsets,
            "tier": tiers,
            "step_id": base_id + steps,
            "rank": ranks,
        }
    )
