"""Corpus-wide deduplication of lines, paragraphs and long passages.

Each text unit is normalised and hashed map-side, so only digests and offsets are grouped. A line that appears in a
billion documents is pre-aggregated to one row per task, and the result is joined back with a salted join. Document
text is shuffled once, to remove the duplicate spans.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metrogauge.llm.batches import iter_chunk_slices, use_small_batches
from metrogauge.llm.documents import with_row_key, text_or_empty
from metrogauge.llm.text_units import (
    UNIT_DELIMITERS,
    Unit,
    iter_delimited_units,
    meets_min_length,
    iter_phrase_units,
)
from metrogauge.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    sharded_join,
    with_shard_counts,
)
from metrogauge.session import materialize, register_module_by_value, shuffle_partitions

register_module_by_value(__name__)

_BUCKETS_PER_PARTITION = 64
_SHARDS_PER_PARTITION = 8
_OCCURRENCE_COLUMNS = ("digest", "rank", "key", "start", "end")
_FIRST_OCCURRENCE_EXPR = "min(struct(rank, key, start))"

_OFFSET_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_UNITS_TYPE = pa.list_(pa.struct([("digest", pa.binary()), *_OFFSET_FIELDS]))
_SPAN_TYPE = pa.struct(
    [*_OFFSET_FIELDS, ("kept_in", pa.int64()), ("kept_at", pa.int64())]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)


def deduplicate_text_units(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    min_chars: int = 20,
    rank_col: str | None = None,
    passage_words: int | None = None,
    min_count: int = 3,
) -> DataFrame:
    """Deduplicate text by ``unit`` (line or paragraph), keeping the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``removed_chars`` and the ``removed`` spans for each row. A span's
    ``start`` and ``end`` are code point offsets into the original text and include the unit's trailing line break;
    ``kept_in`` and ``kept_at`` are the id and offset of the first occurrence. Overlapping units are merged into one
    span, which takes its ``kept_in`` and ``kept_at`` from the first unit.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace. Blank units are skipped.
    Occurrences are ordered by ``rank_col`` if given, then by id (both nulls last), then by offset, so duplicates
    within a document are also removed.

    A duplicate is treated as coincidental and kept only if it is both rare and short: it occurs fewer than
    ``min_count`` times in the corpus and has fewer than ``min_chars`` characters once normalised. Duplicates separated
    only by whitespace are measured and removed together. With ``min_count=2``, all duplicates are removed.

    If ``passage_words`` is set, selected phrases of just over half that many words are also units. This detects every
    duplicate passage of at least that length, even if it shares no full line with the original, and leaves fewer than
    half that many words at either end. Apart from whole units, nothing shorter than a phrase is removed.

    Null text is treated as empty, long texts are never truncated, and a document keeps its row even if all its text is
    removed. Among duplicate rows, one keeps its text. Other columns are ignored, and empty input returns no rows.
    """
    use_small_batches(docs.sparkSession)
    delimiter = UNIT_DELIMITERS[unit]
    rank = F.struct(F.isnull(rank_col), rank_col) if rank_col else F.lit(0)
    texts = docs.select(
        F.col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        rank.alias("rank"),
    )
    keyed_docs = with_row_key(texts, "id")

    def split_units(text: str) -> list[Unit]:
        phrases = iter_phrase_units(text, passage_words) if passage_words else ()
        return [*iter_delimited_units(text, delimiter), *phrases]

    def deduplicate(text: str, duplicates: list[dict]) -> tuple[str, list[dict]]:
        spans = []
        for group, group_text in _group_adjacent_spans(text, duplicates):
            if any(span["n"] >= min_count for span in group) or meets_min_length(
                group_text, min_chars, passage_words
            ):
                spans += group
        return _remove_spans(text, spans)

    @F.arrow_udf(from_arrow_type(_UNITS_TYPE))
    def split_units_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(split_units, texts[chunk].to_pylist()), _UNITS_TYPE)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def deduplicate_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            map(deduplicate, texts[chunk].to_pylist(), spans[chunk].to_pylist())
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(result, _REMOVAL_RESULT_TYPE) for result in results]
        )

    # Use inline_outer so Spark does not evaluate the UDF a second time to filter out documents with no units.
    units = keyed_docs.select(
        "key", "row.rank", F.inline_outer(split_units_udf("row.text"))
    )
    duplicates = _find_duplicate_spans(materialize(units).where("digest IS NOT NULL"))
    joined = keyed_docs.join(duplicates.hint("merge"), "key", "left")
    deduplicated = joined.select(
        "key",
        deduplicate_udf("row.text", F.expr("coalesce(repeats, array())")).alias("cut"),
    )
    return deduplicated.selectExpr(
        "key.id AS doc_id",
        "cut.text",
        "aggregate(cut.removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "cut.removed",
    )


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """For each ``key`` with duplicates, return their sorted spans as ``repeats``, each with its unit's count ``n``."""
    # Detect skew per hash bucket: bucket counts need almost no shuffle, and a digest can only be hot if its bucket is.
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(units.sparkSession)
    units = units.withColumn("bucket", F.pmod(F.xxhash64("digest"), num_buckets))
    hot_keys = find_hot_keys(units, ["bucket"], min_rows=1, grain=_SHARDS_PER_PARTITION)
    if hot_keys is None:
        occurrences = _earliest_by_window(units)
    else:
        unskewed, skewed = (
            with_shard_counts(units, hot_keys).where(cond)
            for cond in ("_shards = 1", "_shards > 1")
        )
        occurrences = _earliest_by_window(unskewed).unionByName(
            _earliest_by_join(skewed)
        )
    span_expr = (
        "struct(start, end, earliest.key.id AS kept_in, earliest.start AS kept_at, n)"
    )
    duplicates = occurrences.where("key <> earliest.key OR start <> earliest.start")
    return duplicates.groupBy("key").agg(
        F.expr(f"sort_array(collect_list({span_expr})) AS repeats")
    )


def _earliest_by_window(units: DataFrame) -> DataFrame:
    """Add each digest's ``earliest`` occurrence and count ``n`` in one shuffle, which sends its rows to one task."""
    over_digest = "OVER (PARTITION BY digest)"
    return units.selectExpr(
        *_OCCURRENCE_COLUMNS,
        f"{_FIRST_OCCURRENCE_EXPR} {over_digest} AS earliest",
        f"count(*) {over_digest} AS n",
    )


def _earliest_by_join(units: DataFrame) -> DataFrame:
    """Return duplicated units with their ``earliest`` occurrence and count ``n``, using a skew-safe join."""
    digest_stats = units.groupBy("digest").agg(
        F.expr(f"{_FIRST_OCCURRENCE_EXPR} AS earliest"), F.expr("count(*) AS n")
    )
    duplicate_digests = materialize(digest_stats.where("n > 1"))
    hot_keys = find_hot_keys_from_counts(
        duplicate_digests, ["digest"], "n", min_rows=1, grain=_SHARDS_PER_PARTITION
    )
    return sharded_join(
        units.select(*_OCCURRENCE_COLUMNS),
        duplicate_digests,
        ["digest"],
        ["key", "start"],
        hot_keys,
    )


def _group_adjacent_spans(
    text: str, spans: list[dict]
) -> Iterator[tuple[list[dict], str]]:
    """Group sorted ``spans`` separated by at most whitespace, yielding each group with the text it covers."""
    group, end = [], 0
    for span in spans:
        if group and text[end : span["start"]].strip():
            yield group, text[group[0]["start"] : end]
            group = []
        group.append(span)
        end = max(end, span["end"])
    if group:
        yield group, text[group[0]["start"] : end]


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """Return the text with the sorted ``spans`` removed, and the spans with overlaps merged into the earlier one."""
    segments, merged_spans, position = [], [], 0
    for span in spans:
        if span["start"] >= position:
            segments.append(text[position : span["start"]])
            merged_spans.append(span)
        position = merged_spans[-1]["end"] = max(position, span["end"])
    return "".join([*segments, text[position:]]), merged_spans
