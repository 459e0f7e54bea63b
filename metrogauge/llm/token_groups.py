"""Lining up the tokens of two tokenizers by the bytes of text that they cover, inside a task."""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from metrogauge.llm.tokens import (
    PIECE_SPACE,
    Encoder,
    PieceEncoder,
    WordRules,
    tokenizer_path,
)
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level ``tokenizers`` file, A, and a SentencePiece model, B, as they travel to the executors."""

    definition: str
    rules: WordRules | None
    model: bytes
    # For A and for B, the bytes that each id stands for.
    token_bytes: tuple[pa.Array, pa.Array]

    @classmethod
    def load(
        cls,
        file_a: str = "byte_bpe_50k.json",
        file_b: str = "piece_bpe_32k.model",
        folder: str | None = None,
    ) -> "TokenizerPair":
        definition = tokenizer_path(file_a, folder).read_text(encoding="utf-8")
        model = tokenizer_path(file_b, folder).read_bytes()
        entries = _load_byte_level_vocab(definition), _load_sentencepiece_vocab(model)
        return cls(
            definition,
            WordRules.of(definition),
            model,
            tuple(pa.array(own, pa.binary()) for own in entries),
        )


class Alignment(NamedTuple):
    """Some texts, cut into groups wherever a token of A and a token of B end together. Those two are a link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    # Each text's ids, written as ``a1,a2|b1;a3|b2,b3``.
    groups: pa.Array
    # The ids of all links, one text after the other.
    a_ids: np.ndarray
    b_ids: np.ndarray


class Aligner:
    def __init__(self, tokenizers: TokenizerPair):
        byte_level = Encoder(
            tokenizers.definition, tokenizers.rules, plain_specials=True
        )
        self._encoders = byte_level, PieceEncoder(tokenizers.model)
        self._token_bytes = tokenizers.token_bytes
        self._decimals = pa.array(
            np.arange(max(map(len, tokenizers.token_bytes)))
        ).cast(pa.large_string())

    def align(self, texts: pa.Array) -> Alignment:
        """Align a space plus each text. An empty text has no tokens, nor has one that either side changes."""
        texts = texts.cast(pa.string())
        spaced = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        encoded = [encoder.ids(spaced) for encoder in self._encoders]
        is_intact = np.ones(len(texts), bool)
        for (ids, bounds), entries in zip(encoded, self._token_bytes):
            is_intact &= np.asarray(
                pc.equal(
                    _join_slices(entries.take(ids), bounds[1:], b""),
                    spaced.cast(pa.binary()),
                )
            )

        counts = [np.diff(bounds) * is_intact for _, bounds in encoded]
        tokens = [ids[np.repeat(is_intact, np.diff(bounds))] for ids, bounds in encoded]
        ends = [
            np.cumsum(np.asarray(pc.binary_length(own)).take(ids))
            for own, ids in zip(self._token_bytes, tokens)
        ]
        closers = [
            np.flatnonzero(np.isin(own, other, kind="table"))
            for own, other in (ends, ends[::-1])
        ]
        group_ends = np.searchsorted(closers[0], np.cumsum(counts[0]))

        sides = [
            _join_slices(self._decimals.take(ids), last + 1, ",")
            for ids, last in zip(tokens, closers)
        ]
        groups = _join_slices(
            pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())),
            group_ends,
            ";",
        )
        return Alignment(
            *counts,
            np.diff(group_ends, prepend=0),
            groups,
            *map(np.take, tokens, closers)
        )


def _join_slices(parts: pa.Array, ends: np.ndarray, separator: str | bytes) -> pa.Array:
    """Consecutive stretches of ``parts``, each joined into one."""
    stretches = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), parts)
    return pc.binary_join(stretches, pa.scalar(separator, parts.type))


def _load_byte_level_vocab(definition: str) -> list[bytes]:
    # A visible byte is written as the Latin-1 character that it is, and the others as characters from U+0100 on.
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unmasked = {256 + number: byte for number, byte in enumerate(hidden)}
    entries = {
        number: entry
        for entry, number in json.loads(definition)["model"]["vocab"].items()
    }
    return [
        entries.get(number, "").translate(unmasked).encode("latin-1")
        for number in range(max(entries) + 1)
    ]


def _load_sentencepiece_vocab(model: bytes) -> list[bytes]:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(len(processor)))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(number)
            else piece.replace(PIECE_SPACE, " ").encode()
        )
        for number, piece in enumerate(pieces)
    ]
