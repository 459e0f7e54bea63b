"""Align two tokenizers over a corpus and build an inverted bitmap index from token id pairs to documents.

An A token and a B token that end at the same byte offset form a *link*, and their ids form a *pair*. Pair frequencies
show how the tokens of one vocabulary map to those of the other.

Each document is tokenized once, in its input partition, and assigned a slot in a block. Within a block, a pair's link
counts per document are stored as bit *planes*: one bitmap per bit of the count. Their union is the pair's document
bitmap. Popcounts give the corpus-wide totals, which are mapped back to documents through the same postings. Neither
text nor individual links are shuffled, and even a pair that occurs in every document causes no row skew.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrogauge.llm.batches import iter_chunk_slices, iter_strings, use_small_batches
from metrogauge.llm.bitmaps import (
    BLOCK_SLOTS,
    Bitmaps,
    union_bitmaps,
    sum_weights_by_slot,
)
from metrogauge.llm.documents import text_or_empty
from metrogauge.llm.token_groups import Aligner, Alignment, TokenizerPair
from metrogauge.session import materialize, scratch_folder, register_module_by_value

register_module_by_value(__name__)

# A bitmap key packs the two token ids and the plane index. The last plane holds the union of the others.
_ID_BITS, _PLANE_BITS = 24, 6
DOCUMENT_PLANE = (1 << _PLANE_BITS) - 1

_CHUNK_BYTES = 1 << 19
_BLOCK_LINKS = 1 << 21

_DOCUMENT_FIELDS = {
    "slot": pa.int32(),
    **dict.fromkeys(("doc_id", "n_a", "n_b", "n_groups"), pa.int64()),
    "groups": pa.string(),
}
_POSTING_FIELDS = {
    **dict.fromkeys(("a_id", "b_id", "plane"), pa.int32()),
    "places": pa.binary(),
    "bits": pa.binary(),
}
# Document rows and posting rows are produced in a single pass, so they share a schema.
_INDEX_SCHEMA = pa.schema({"block": pa.int64(), **_DOCUMENT_FIELDS, **_POSTING_FIELDS})
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum", "n_unshared")


@dataclass(frozen=True)
class PairIndex:
    # One row per document: ``block``, ``slot``, ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups``.
    documents: DataFrame
    # One slot bitmap (``places`` and ``bits``) per ``block``, ``a_id``, ``b_id`` and ``plane``.
    postings: DataFrame

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Counts of ``documents`` and ``links`` per (``a_id``, ``b_id``); ``is_best`` flags each B id's top pairs.

        When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore
        roughly bounded by the combined byte size of the two vocabularies, regardless of corpus size.
        """
        popcounts = self.postings.withColumn("ones", F.bitmap_count("bits"))
        counts = popcounts.groupBy("a_id", "b_id").agg(
            F.expr(f"sum(ones) FILTER (WHERE plane = {DOCUMENT_PLANE}) AS documents"),
            F.expr(
                f"sum(shiftleft(ones, plane)) FILTER (WHERE plane < {DOCUMENT_PLANE}) AS links"
            ),
        )
        return materialize(
            counts.selectExpr(
                "*", "links = max(links) OVER (PARTITION BY b_id) AS is_best"
            )
        )

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and four link metrics for each document.

        ``n_links`` counts all links, ``n_best`` those whose pair is the most frequent for its B id (including ties),
        and ``n_unshared`` those whose pair occurs in no other document. ``count_sum`` sums the corpus-wide frequency
        of each link's pair.
        """
        planes = self.postings.where(f"plane < {DOCUMENT_PLANE}").join(
            F.broadcast(self.pair_counts), ["a_id", "b_id"]
        )
        schema = (
            self.documents.drop("block", "slot")
            .selectExpr("*", *[f"0L AS {name}" for name in _SCORE_COLUMNS])
            .schema
        )
        blocks = self.documents.groupBy("block").cogroup(
            planes.drop("a_id", "b_id").groupBy("block")
        )
        return blocks.applyInArrow(_score_block, schema.toNullable())


def index_token_pairs(
    docs: DataFrame,
    tokenizers: TokenizerPair | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    store_groups_as: Callable[[str], str] = str,
    block_documents: int = BLOCK_SLOTS,
) -> PairIndex:
    """Align both tokenizations of each document's full text and write the index to the shared scratch folder.

    A space is prepended for tokenizer A; tokenizer B adds it itself. Special token strings are treated as plain
    text. Links split the token ids into ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``. This string is about four
    times the size of the text, so ``store_groups_as`` can be used to shrink it before it is written.

    A text gets no tokens, zero counts and empty groups if it is null, is empty, or does not round-trip byte for byte
    through both tokenizers. Rows with null or duplicate ids are treated as separate documents. Other columns are
    ignored, and empty input produces no rows. ``block_documents`` only affects performance.
    """
    if not 0 < block_documents <= BLOCK_SLOTS:
        raise ValueError(f"A block holds 1 to {BLOCK_SLOTS} documents.")
    spark, tokenizers = docs.sparkSession, tokenizers or TokenizerPair.load()
    use_small_batches(spark)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        block_id = next(block_ids)
        num_docs = 0
        num_links = 0
        planes = []
        for batch in _split_batches(batches, block_documents):
            if num_docs + len(batch) > block_documents or num_links > _BLOCK_LINKS:
                yield _build_postings(block_id, planes)
                block_id = next(block_ids)
                num_docs = 0
                num_links = 0
                planes = []
            alignment, slots = aligner.align(batch["text"]), np.arange(
                num_docs, num_docs + len(batch)
            )
            planes += _build_bit_planes(alignment, slots)
            num_docs = num_docs + len(batch)
            num_links = num_links + len(alignment.a_ids)
            groups = [
                store_groups_as(doc_groups) if doc_groups else ""
                for doc_groups in iter_strings(alignment.groups)
            ]
            yield _to_index_batch(
                block_id,
                dict(
                    zip(
                        _DOCUMENT_FIELDS,
                        (slots, batch["doc_id"], *alignment[:3], groups),
                    )
                ),
            )
        yield _build_postings(block_id, planes)

    index_path = scratch_folder(spark, "token-pairs")
    schema = from_arrow_schema(_INDEX_SCHEMA)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    texts.mapInArrow(index_partition, schema).write.parquet(index_path)

    def read_index_rows(fields: dict, non_null_col: str) -> DataFrame:
        return (
            spark.read.schema(schema)
            .parquet(index_path)
            .where(f"{non_null_col} IS NOT NULL")
            .select("block", *fields)
        )

    return PairIndex(
        read_index_rows(_DOCUMENT_FIELDS, "slot"),
        read_index_rows(_POSTING_FIELDS, "plane"),
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            for start in range(chunk.start, chunk.stop, max_rows):
                yield batch[start : min(start + max_rows, chunk.stop)]


def _build_bit_planes(alignment: Alignment, slots: np.ndarray) -> Iterator[Bitmaps]:
    """For each bit position, yield per-pair bitmaps of the documents whose link count has that bit set."""
    pairs = alignment.a_ids.astype(np.int64) << _ID_BITS | alignment.b_ids
    postings, link_counts = np.unique(
        pairs * BLOCK_SLOTS + np.repeat(slots, alignment.n_groups), return_counts=True
    )
    for plane in range(int(link_counts.max(initial=0)).bit_length()):
        pairs, doc_slots = np.divmod(
            postings[link_counts >> plane & 1 > 0], BLOCK_SLOTS
        )
        yield Bitmaps.of(pairs << _PLANE_BITS | plane, doc_slots)


def _build_postings(block_id: int, chunk_planes: list[Bitmaps]) -> pa.RecordBatch:
    """Merge the bit planes of a block's chunks and add each pair's document bitmap, the union of its planes."""
    if not chunk_planes:
        return pa.RecordBatch.from_pylist([], _INDEX_SCHEMA)
    planes = union_bitmaps(chunk_planes)
    keys, positions, bits = union_bitmaps(
        [planes, planes.renumbered(planes.numbers() | DOCUMENT_PLANE)]
    ).serialized()
    a_ids, b_ids = np.divmod(keys >> _PLANE_BITS, 1 << _ID_BITS)
    return _to_index_batch(
        block_id,
        dict(
            zip(_POSTING_FIELDS, (a_ids, b_ids, keys & DOCUMENT_PLANE, positions, bits))
        ),
    )


def _to_index_batch(block_id: int, columns: dict) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns = {"block": np.full(num_rows, block_id), **columns}
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(num_rows, f.type)
        )
        for f in _INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, _INDEX_SCHEMA)


def _score_block(documents: pa.Table, planes: pa.Table) -> pa.Table:
    """Score each document in a block by summing the weights of the planes in which its bit is set."""
    weights = 1 << planes["plane"].to_numpy().astype(np.int64)
    counts = planes["links"].to_numpy()
    if int(counts.max(initial=0)) * int(documents["n_groups"].to_numpy().max()) >> 63:
        # Use Python ints so that a sum exceeding int64 raises below instead of silently overflowing.
        counts = counts.astype(object)
    factors = (
        1,
        planes["is_best"].to_numpy(),
        counts,
        planes["documents"].to_numpy() == 1,
    )
    slots = documents["slot"].to_numpy()
    scored = documents.drop_columns(["block", "slot"])
    for name, factor in zip(_SCORE_COLUMNS, factors):
        totals = sum_weights_by_slot(planes["places"], planes["bits"], weights * factor)
        scored = scored.append_column(name, pa.array(totals[slots], pa.int64()))
    return scored
