import itertools
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metrogauge.llm.bitmaps import (
    BLOCK_SLOTS,
    Bitmaps,
    union_bitmaps,
    sum_weights_by_slot,
)
from metrogauge.llm.token_groups import Aligner, TokenizerPair
from metrogauge.llm.token_pairs import index_token_pairs
from metrogauge.llm.tokens import tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of


@cache
def tokenizers():
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json", None)))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=str(tokenizer_path("piece_bpe_32k.model", None))
    )


def reference_token_groups(text):
    """Encode the full text with tokenizers A and B and return both lists of token IDs for each aligned group."""
    if not text:
        return []
    byte_tokenizer, sp_tokenizer = tokenizers()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    b_pieces = zip(b_ids, map(sp_tokenizer.id_to_piece, b_ids))
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in b_pieces
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    offset_maps = [
        dict(zip(itertools.accumulate(map(len, tokens)), ids))
        for tokens, ids in ((a_encoding.tokens, a_encoding.ids), (b_bytes, b_ids))
    ]
    boundaries = [0, *sorted(offset_maps[0].keys() & offset_maps[1].keys())]
    return [
        [
            [id_by_end[end] for end in range(start + 1, stop + 1) if end in id_by_end]
            for id_by_end in offset_maps
        ]
        for start, stop in itertools.pairwise(boundaries)
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_scores(rows):
    """Compute the expected ``PairIndex.scores`` and ``PairIndex.pair_counts`` rows by counting each pair occurrence."""
    aligned = [(doc_id, reference_token_groups(text)) for doc_id, text in rows]
    pairs_by_doc = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups] for _, groups in aligned
    ]
    pair_counts = Counter(itertools.chain(*pairs_by_doc))
    doc_frequencies = Counter(itertools.chain(*map(set, pairs_by_doc)))
    max_counts = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    scores = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            written(groups),
            len(doc_pairs),
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in doc_pairs),
            sum(pair_counts[pair] for pair in doc_pairs),
            sum(doc_frequencies[pair] == 1 for pair in doc_pairs),
        )
        for (doc_id, groups), doc_pairs in zip(aligned, pairs_by_doc)
    ]
    return scores, [
        (*pair, doc_frequencies[pair], count, count == max_counts[pair[1]])
        for pair, count in pair_counts.items()
    ]


def test_word_level_alignment_matches_full_text_alignment(monkeypatch):
    monkeypatch.setattr("metrogauge.llm.tokens._REMEMBERED_WORDS", 3000)
    rng = random.Random(3)
    fragments = [
        *" " * 9,
        *"\n\t\r\xa0　\x85\x00'.1é語😀ﬁ▁",
        " " * 17,
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(3000)),
        "end ",
    ]
    aligner = Aligner(TokenizerPair.load())
    for batch_slice in (
        slice(0, 1),
        slice(0, 600),
        slice(500, 600),
        slice(400, 2500),
        slice(2000, None),
    ):
        expected = [
            written(reference_token_groups(text)) for text in texts[batch_slice]
        ]
        assert (
            aligner.align(pa.array(texts)[batch_slice]).groups.to_pylist() == expected
        )


def test_bitmap_union_serializes_to_two_bytes_per_nonzero_byte():
    bitmaps = Bitmaps.of(np.array([5, 5, 9]), np.array([0, 3, BLOCK_SLOTS - 1]))
    keys, byte_offsets, bitmasks = union_bitmaps(
        [bitmaps, Bitmaps.of(np.array([5, 5]), np.array([3, 9]))]
    ).serialized()
    assert list(zip(keys, byte_offsets.to_pylist(), bitmasks.to_pylist())) == [
        (5, b"\0\1", b"\x09\2"),
        (9, b"\xff", b"\x80"),
    ]
    totals = sum_weights_by_slot(byte_offsets, bitmasks, np.array([10, 7]))
    assert {slot: totals[slot] for slot in np.flatnonzero(totals)} == {
        0: 10,
        3: 10,
        9: 10,
        BLOCK_SLOTS - 1: 7,
    }


@pytest.mark.parametrize("block_documents", [7, BLOCK_SLOTS])
def test_index_matches_reference_with_edge_cases_and_skew(spark, block_documents):
    rows = [(n, generate_text(n, n % 40)) for n in range(120)] + [
        (200, "the same text. " * 9)
    ] * 60
    rows += [
        (None, None),
        (None, "no id"),
        (201, "a ▁ is lost"),
        (202, "<|endoftext|> 😀 "),
        (203, "go " * 200_000),
    ]
    index = index_token_pairs(documents(spark, rows), block_documents=block_documents)
    expected_scores, expected_pair_counts = reference_scores(rows)
    assert Counter(rows_of(index.scores())) == Counter(expected_scores)
    assert rows_of(index.pair_counts) == sorted(expected_pair_counts)
    assert (201, 0, 0, 0, "", 0, 0, 0, 0) in expected_scores


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    assert (
        rows_of(index_token_pairs(documents(spark, rows)).scores())
        == reference_scores(rows)[0]
    )
