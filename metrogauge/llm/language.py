"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their size and hash functions
and are stored transposed, with one bit per language in each slot. ANDing an n-gram's slots therefore gives a
bitmask of all languages that contain it. Hits are counted per language over a text and corrected for the filter's
false positive rate, and the highest-scoring language is the prediction.

Filters are broadcast in size-limited groups, 256 languages by default. Each group takes one pass over the data.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.llm.batches import iter_chunk_slices, use_small_batches
from metrogauge.llm.documents import text_or_empty
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.skew import lookup_join
from metrogauge.session import broadcast_bytes, materialize, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

# An n-gram's slots are consecutive 20-bit fields of its hash. The filters take 1 MiB per eight languages.
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
_PROBES = 3
# Number of bits in a Spark bitmap.
_BITMAP_BITS = 1 << 15

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_CHARS = 1 << 17
_MAX_BUFFERED_COUNTS = 1 << 19


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]
    orders: tuple[int, ...]
    # Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to language ``i``.
    masks: np.ndarray
    # Per language, the probability that its filter matches an n-gram that was never inserted.
    false_positive_rates: np.ndarray

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for hashes, bounds in _hash_ngrams(texts, self.orders):
            nonempty_indices = np.flatnonzero(np.diff(bounds))
            totals[:, 0] += np.diff(bounds)
            masks = np.full((len(self.masks), len(hashes)), 0xFF, np.uint8)
            for probe in range(_PROBES):
                masks &= self.masks.take(
                    hashes >> (probe * _SLOT_BITS) & (_SLOTS - 1), axis=1
                )
            for lang_index in range(len(self.languages)):
                bits = masks[lang_index // 8] >> (lang_index % 8) & 1
                hits[nonempty_indices, lang_index] += np.add.reduceat(
                    bits, bounds[nonempty_indices], dtype=np.int32
                )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(1 - fp_rates, 1e-9),
            0,
            1,
        )

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = self.shares(texts)
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
            )
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for any number of languages, sorted by language name and split into ``groups``."""

    # One ``bitmap`` per ``lang`` and filter ``part``, along with the language's ``group``.
    bitmaps: DataFrame
    groups: int
    orders: tuple[int, ...]

    def filters(self, group: int) -> LanguageFilters:
        """Collect one group to the driver and pack each language's bit array into one bit slice of the masks."""
        bitmaps = self.bitmaps.filter(F.col("group") == group).toArrow()
        languages = tuple(sorted(bitmaps["lang"].unique().to_pylist()))
        masks = np.zeros(((len(languages) + 7) // 8, _SLOTS), np.uint8)
        fp_rates = []
        for lang_index, language in enumerate(languages):
            packed = np.zeros((_SLOTS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
            for row in bitmaps.filter(pc.equal(bitmaps["lang"], language)).to_pylist():
                packed[row["part"]] = np.frombuffer(row["bitmap"], np.uint8)
            bits = np.unpackbits(packed, bitorder="little")
            masks[lang_index // 8] |= bits << (lang_index % 8)
            fp_rates.append(bits.mean() ** _PROBES)
        return LanguageFilters(languages, self.orders, masks, np.array(fp_rates))


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    orders: Sequence[int] = (2, 3, 4),
    min_share: float = 5e-6,
    min_contrast: float = 0.1,
) -> LanguageModel:
    """Build the Bloom filters from the full text of every labelled row.

    An n-gram is added to a language's filter if its relative frequency in that language meets two thresholds:
    ``min_share``, which bounds the filter's load, and ``min_contrast`` times its highest relative frequency in any
    language, which excludes quotations and mislabelled text.

    Any number of labels is supported. A label with no qualifying n-gram (e.g. all its texts are null or have no
    letters) is not learned. Duplicate rows are each counted, and empty input produces a model with no groups.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    count_fn = partial(_count_ngrams, orders=orders)
    partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        count_fn, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.expr("sum(n) AS n"))
    )

    totals = materialize(counts.groupBy("lang").agg(F.expr("sum(n) AS total")))
    totals = scan(totals, [], ["lang"], {"number": sum_before("1")})
    group_size = 8 * max(broadcast_bytes(docs.sparkSession) // _SLOTS, 1)

    shares = lookup_join(counts, totals, ["lang"], ["gram"]).withColumn(
        "share", F.expr("n / total")
    )
    threshold = F.greatest(
        F.lit(min_share), F.max("share").over(Window.partitionBy("gram")) * min_contrast
    )
    selected = shares.withColumn("least", threshold).filter("share >= least")
    slot_exprs = ", ".join(
        f"shiftright(gram, {probe * _SLOT_BITS}) & {_SLOTS - 1}"
        for probe in range(_PROBES)
    )
    slots = selected.selectExpr(
        f"number DIV {group_size} AS group",
        "lang",
        f"explode(array({slot_exprs})) AS slot",
    )
    bitmaps = slots.groupBy(
        "group", "lang", F.expr(f"slot DIV {_BITMAP_BITS} AS part")
    ).agg(F.expr(f"bitmap_construct_agg(slot % {_BITMAP_BITS}) AS bitmap"))
    return LanguageModel(
        materialize(bitmaps), math.ceil(totals.count() / group_size), tuple(orders)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the predicted ``language`` of the full text and a ``score`` from 0 to 1 for each row.

    The score is the fraction of the text's n-grams that the language contains. Ties go to the first language by
    name. Null texts and texts without letters are ``und`` with score 0, as is every text if the model is empty. Ids
    are passed through, so duplicate rows produce duplicate results. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _with_prediction(texts, model, F.col("text")).select("doc_id", "verdict.*")


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows, unchanged, where ``identify_languages`` predicts a known language scoring at least ``min_score``."""
    predictions = _with_prediction(
        docs.select(F.struct("*").alias("row")), model, F.col("row")[text_col]
    )
    is_known = (F.col("verdict.language") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return predictions.filter(is_known).select("row.*")


def _with_prediction(df: DataFrame, model: LanguageModel, text: Column) -> DataFrame:
    """Add a ``verdict`` column with the highest-scoring prediction across all filter groups.

    Rows are materialized between groups so that a task only loads one group's filters.
    """
    spark = df.sparkSession
    use_small_batches(spark)
    df = df.withColumn("verdict", _predict_language(spark, model.filters(0), text))
    for group in range(1, model.groups):
        df = materialize(df).withColumn(
            "rival", _predict_language(spark, model.filters(group), text)
        )
        df = df.withColumn(
            "verdict", F.expr("IF(rival.score > verdict.score, rival, verdict)")
        ).drop("rival")
    return df


def _predict_language(
    spark: SparkSession, filters: LanguageFilters, text: Column
) -> Column:
    broadcast_filters = spark.sparkContext.broadcast(vars(filters))
    result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageFilters(**broadcast_filters.value)
        return pa.array(
            [
                pred
                for chunk in iter_chunk_slices(texts)
                for pred in model.identify(texts[chunk].to_pylist())
            ],
            result_type,
        )

    return identify(text_or_empty(text))


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercased code points, replacing everything except letters and combining marks with a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint64)
    lookup[distinct] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, distinct.tolist())
    ]
    return lookup.take(code_points)


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes block by block. The hashes of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``.

    N-grams never span words, but may include the space on either side of a word.
    """
    joined = "".join(f" {text} " for text in texts)
    text_starts = np.cumsum([0, *(len(text) + 2 for text in texts)])
    max_order = max(orders)
    for start in range(0, len(joined), _BLOCK_CHARS):
        size = min(_BLOCK_CHARS, len(joined) - start)
        code_points = _normalize_code_points(
            joined[start : start + size + max_order].ljust(size + max_order)
        )
        in_word = code_points != _SPACE
        hashes = np.zeros(size, np.uint64)
        valid = in_word[:size]
        for order in range(1, max_order + 1):
            hashes ^= code_points[order - 1 :][:size]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            if order == 2:
                valid = valid | in_word[1:][:size]
            elif order > 2:
                valid = valid & in_word[order - 2 :][:size]
            if order in orders and len(offsets := np.flatnonzero(valid)):
                yield hashes.take(offsets).view(np.int64), np.searchsorted(
                    offsets, text_starts - start
                )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, with map-side aggregation across blocks."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns(["lang", "gram", "n"]).to_batches()

    buffer, buffered_rows = [], 0
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunk_slices(texts):
                for hashes, _ in _hash_ngrams(texts[chunk].to_pylist(), orders):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    buffer.append(
                        pa.table(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )
                    )
                    buffered_rows += len(ngrams)
                    if buffered_rows >= _MAX_BUFFERED_COUNTS:
                        yield from merge_counts(buffer)
                        buffer, buffered_rows = [], 0
    if buffer:
        yield from merge_counts(buffer)
