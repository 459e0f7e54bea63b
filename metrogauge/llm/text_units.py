"""Split text into units (a digest plus offsets) for duplicate detection across a corpus.

Line and paragraph units miss passages that were pasted mid-line or rewrapped. Phrase units catch these: they are
word n-grams selected by content alone, so every copy of a passage yields the same fingerprints. See
Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003).
"""

import hashlib
import itertools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import xxhash

from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# Lines end at a newline; paragraphs end at a newline followed by blank lines.
UNIT_DELIMITERS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+"),
}

_WORD_START = re.compile(r"(?<=\s)\S")
# Lookup table indexed by code point, ending one past the last whitespace character.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_CHUNK_CHARS = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (digest, start, end), with offsets in code points.
Unit = tuple[bytes, int, int]


def iter_delimited_units(text: str, delimiter: re.Pattern) -> Iterator[Unit]:
    """Split on ``delimiter`` and yield the non-blank units. Each span includes its trailing delimiter."""
    offsets = itertools.chain(
        [0], (match.end() for match in delimiter.finditer(text)), [len(text)]
    )
    for start, end in itertools.pairwise(offsets):
        normalized = " ".join(_normalize_text(text[start:end]).split())
        if normalized:
            yield hashlib.blake2b(
                normalized.encode(), digest_size=16
            ).digest(), start, end


def iter_phrase_units(text: str, passage_words: int) -> Iterator[Unit]:
    """Yield the minimum-hash phrase in each sliding window of ``passage_words`` words, taking the leftmost on ties.

    A phrase is just over half the window length, so there are no gaps between the phrases of a longer passage.
    Each span includes its trailing whitespace.
    """
    ngram_size = _phrase_word_count(passage_words)
    start, end, last_start = 0, 0, -1
    # Process long texts in chunks that overlap by ``passage_words - 1`` words.
    while end < len(text):
        next_word = _WORD_START.search(text, end + _CHUNK_CHARS)
        end = next_word.start() if next_word else len(text)
        words = text[start:end].split()
        if len(words) < passage_words:
            continue
        normalized = _normalize_text("\n".join(words)).encode().split(b"\n")
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized), "<u8", len(words)
        )
        offsets = [*(_word_starts(text[start:end]) + start).tolist(), end]
        for i in _winnow(hashes, ngram_size, passage_words - ngram_size + 1):
            if offsets[i] > last_start:
                last_start = offsets[i]
                yield xxhash.xxh3_128_digest(
                    b" ".join(normalized[i : i + ngram_size])
                ), last_start, offsets[i + ngram_size]
        start = offsets[-passage_words]


def meets_min_length(text: str, min_chars: int, passage_words: int | None) -> bool:
    """Return whether the normalized text has at least ``min_chars`` characters or enough words for a phrase."""
    words = _normalize_text(text).split(maxsplit=min_chars)
    return len(" ".join(words)) >= min_chars or bool(
        passage_words and len(words) >= _phrase_word_count(passage_words)
    )


def _phrase_word_count(passage_words: int) -> int:
    return passage_words // 2 + 1


def _word_starts(text: str) -> np.ndarray:
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return (is_space[:-1] > is_space[1:]).nonzero()[0]


def _winnow(word_hashes: np.ndarray, ngram_size: int, window_size: int) -> list[int]:
    """Return the start indices of the n-grams with the minimum hash in any window of ``window_size`` n-grams."""
    hashes = np.correlate(word_hashes, np.full(ngram_size, _HASH_MULTIPLIER).cumprod())
    windows = np.ndarray(
        (len(hashes) - window_size + 1, window_size),
        hashes.dtype,
        hashes,
        strides=hashes.strides * 2,
    )
    return (
        np.bincount(windows.argmin(axis=1) + np.arange(len(windows)))
        .nonzero()[0]
        .tolist()
    )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()
