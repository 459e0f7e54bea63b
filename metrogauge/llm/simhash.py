"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints are deduplicated first. ``hamming.find_hamming_edges`` then finds edges between similar fingerprints, and
the connected components of that graph are the near-duplicate groups.
"""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import iter_strings
from metrogauge.llm.documents import with_row_key, text_or_empty, drop_by_key
from metrogauge.llm.hamming import find_hamming_edges
from metrogauge.operators.components import connected_components
from metrogauge.operators.skew import find_hot_keys_from_counts, sharded_join
from metrogauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles, counting duplicates. Text with too few words forms a single shingle, and null or blank text has
    fingerprint 0. Groups are connected components, with edges between fingerprints at most ``max_distance`` bits apart.

    Null ids sort last, and duplicate rows produce duplicate results. Other columns are ignored, and empty input
    returns no rows.
    """
    members = _assign_duplicate_groups(
        with_row_key(docs.select(id_col, text_col), id_col),
        text_col,
        shingle_words,
        max_distance,
    )
    return members.selectExpr(
        "key.id AS doc_id", "fingerprint", "winner.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, the one with the minimum id, with all columns unchanged."""
    keyed_docs = with_row_key(docs, id_col)
    return drop_by_key(
        keyed_docs,
        _assign_duplicate_groups(
            keyed_docs, text_col, shingle_words, max_distance
        ).filter("key <> winner"),
    )


def _assign_duplicate_groups(
    keyed_docs: DataFrame, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``key`` with its ``fingerprint`` and its group's canonical (minimum) key as ``winner``."""

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_strings(texts)],
            pa.int64(),
        )

    doc_fingerprints = materialize(
        keyed_docs.select(
            "key",
            compute_fingerprints(text_or_empty(F.col("row")[text_col])).alias(
                "fingerprint"
            ),
        )
    )
    distinct_fingerprints = _get_min_key_per_group(doc_fingerprints, "fingerprint")
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    fingerprint_components = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    fingerprint_components = materialize(
        fingerprint_components.selectExpr(
            "fingerprint",
            "winner AS key",
            "coalesce(component, fingerprint) AS component",
        )
    )
    canonical_keys = _with_canonical_key(
        fingerprint_components,
        _get_min_key_per_group(fingerprint_components, "component"),
        "component",
    )
    canonical_keys = materialize(canonical_keys.select("fingerprint", "winner"))
    return sharded_join(
        doc_fingerprints,
        canonical_keys,
        ["fingerprint"],
        ["key"],
        find_hot_keys_from_counts(distinct_fingerprints, ["fingerprint"], "members"),
    )


def _get_min_key_per_group(df: DataFrame, group_col: str) -> DataFrame:
    return materialize(
        df.groupBy(group_col).agg(
            F.expr("min(key) AS winner"), F.expr("count(*) AS members")
        )
    )


def _with_canonical_key(df: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    return sharded_join(
        df,
        groups.drop("members"),
        [group_col],
        ["key"],
        find_hot_keys_from_counts(groups, [group_col], "members"),
    )


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.encode().lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time to avoid holding a long text's full word list in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + text[start:end].split()
        )
        start = end
        has_full_shingle = has_full_shingle or len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
