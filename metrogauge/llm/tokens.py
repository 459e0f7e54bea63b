"""Encode texts as token ids within a Spark task.

If a tokenizer never merges across word boundaries, a word's token ids do not depend on its context. Each task
therefore tokenizes a word once and reuses the cached ids for every occurrence.
"""

import itertools
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metrogauge.llm.batches import concatenated_ranges
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 1 << 19

# SentencePiece's space marker.
PIECE_SPACE = "\u2581"

# (ids, offsets): the flattened token ids of a batch of texts, and each text's start offset plus the final end offset.
Encoded = tuple[np.ndarray, np.ndarray]


def tokenizer_path(file_name: str, folder: str | None) -> Path:
    """Return the path to ``file_name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file and its end-of-document token id. Executors do not need access to the file."""

    file_name: str = "byte_bpe_50k.json"
    folder: str | None = None
    end_id: int = 0

    def definition(self) -> str:
        return tokenizer_path(self.file_name, self.folder).read_text(encoding="utf-8")


@dataclass(frozen=True)
class WordRules:
    """Guaranteed token boundaries of a byte-level tokenizer, where text can be split without changing its ids."""

    # Indexed by byte: whether a space before it starts a token. True for visible characters.
    after_space: np.ndarray
    # Indexed by ``256 * byte + next_byte``: whether a token starts between them. True where a run of letters ends.
    between: np.ndarray
    # Indexed by token id: the token's length in bytes.
    token_bytes: np.ndarray

    @classmethod
    def of(cls, definition: str) -> "WordRules | None":
        """Build the rules for a plain byte-level tokenizer, or return None for any other tokenizer."""
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or pre_tokenizer["add_prefix_space"]
        ):
            return None
        needs_context = any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added_tokens
        )
        if config.get("normalizer") or needs_context:
            return None

        after_space = np.arange(256) > ord(" ")
        after_space[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        between = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        for token in added_tokens:
            content = list(token["content"].encode())
            lengths[token["id"]] = len(content)
            between[content[:-1], content[1:]] = False
            after_space[content[0]] = False
        return cls(
            after_space,
            between.ravel(),
            np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)]),
        )

    def spaced_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets (end included) of the spaces that start a token whatever precedes them."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self.after_space[data[1:]]
        return is_start


class _WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses."""

    def __init__(self) -> None:
        self._forget()

    def encode(
        self,
        texts: pa.Array,
        find_boundaries: Callable,
        encode_words: Callable[[pa.Array], Encoded],
    ) -> Encoded:
        """Encode ``texts``. ``find_boundaries`` maps their bytes to a word-start mask that includes the end offset."""
        data, text_offsets = _to_buffers(texts.cast(pa.large_string()))
        is_boundary = find_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _to_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary, encode_words)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts).take(words.indices)
        ids = self._ids.take(concatenated_ranges(starts.take(words.indices), lengths))
        return (
            ids,
            np.concatenate([[0], np.cumsum(lengths)])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _forget(self) -> None:
        # The ids of word ``i`` are ``_ids[_bounds[i] : _bounds[i + 1]]``.
        self._words, self._ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.zeros(0, np.uint32),
            np.array([0]),
        )

    def _learn(
        self, words: pa.Array, encode_words: Callable[[pa.Array], Encoded]
    ) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` with no special tokens added.

    Without ``rules``, texts are encoded whole, bypassing the word cache. With ``plain_specials``, special token
    strings in the input are treated as plain text.
    """

    def __init__(
        self,
        definition: str,
        rules: WordRules | None,
        end_id: int = 0,
        plain_specials: bool = False,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._rules = rules
        self._end_id = end_id
        self._memory = _WordCache()

    def ids(self, texts: pa.Array) -> Encoded:
        return (
            self._memory.encode(texts, self._cuts, self._words)
            if self._rules
            else self._whole(texts)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the token count per text."""
        ids, offsets = self.ids(texts)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> Encoded:
        encode = self._tokenizer.encode_batch_fast
        return _flatten_token_ids(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = self._rules.spaced_starts(data)
        is_boundary[1:-1] |= self._rules.between[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _words(self, words: pa.Array) -> Encoded:
        # Words with a leading space can be encoded as one string; token byte lengths recover the word boundaries.
        data, word_offsets = _to_buffers(words)
        is_boundary = ~self._rules.spaced_starts(data)[word_offsets] | (
            np.diff(word_offsets, append=0) < 2
        )
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._whole(_to_string_array(data, word_offsets[is_boundary]))
        return ids, np.searchsorted(
            np.cumsum(self._rules.token_bytes[ids]), word_offsets, side="right"
        )


class PieceEncoder:
    """SentencePiece encoder for texts that already include the model's leading space (its dummy prefix)."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        self._keeps_words_apart = not any(
            PIECE_SPACE in piece.lstrip(PIECE_SPACE) for piece in pieces
        )
        self._memory = _WordCache()

    def ids(self, texts: pa.Array) -> Encoded:
        return (
            self._memory.encode(texts, self._cuts, self._whole)
            if self._keeps_words_apart
            else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> Encoded:
        unprefixed = pc.utf8_slice_codeunits(texts, 1).to_pylist()
        encoded = (
            self._processor.encode(unprefixed, num_threads=1) if unprefixed else []
        )
        # SentencePiece does not add the leading space to an empty string.
        for i in np.flatnonzero(pc.equal(texts, " ")):
            encoded[i] = [self._processor.piece_to_id(PIECE_SPACE)]
        return _flatten_token_ids(encoded)

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        is_space = np.concatenate([[False], data == ord(" "), [False]])
        return is_space[1:] > is_space[:-1]


def _flatten_token_ids(encoded: list[list[int]]) -> Encoded:
    return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32), np.cumsum(
        [0, *map(len, encoded)]
    )


def _to_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and each text's start offset plus the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
