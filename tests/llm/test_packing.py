import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metrogauge.llm.packing import PackingLayout, assemble_sequences, pack_documents
from metrogauge.llm.tokens import Encoder, Vocabulary, WordRules
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of


def reference_token_ids(texts, vocabulary=Vocabulary()):
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def group_pieces(pieces, key_fn, sort_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_col]):
        groups[key_fn(piece)].append(piece)
    return groups.values()


def assert_valid_packing(pieces, rows):
    """Assert that the pieces contain exactly the input rows' token IDs and are contiguous within each sequence."""
    unpacked = Counter()
    for doc_pieces in group_pieces(
        pieces, lambda piece: (piece.doc_id, piece["copy"]), "start"
    ):
        ids = np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4").tolist()
        assert [*(p.start for p in doc_pieces), doc_pieces[0].doc_tokens] == [
            0,
            *itertools.accumulate(p.length for p in doc_pieces),
        ]
        unpacked[doc_pieces[0].doc_id, tuple(ids)] += 1
    assert unpacked == Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            map(tuple, reference_token_ids(text for _, text in rows)),
        )
    )
    for sequence in group_pieces(pieces, lambda piece: piece.sequence_id, "offset"):
        *offsets, end = 0, *itertools.accumulate(piece.length for piece in sequence)
        assert [piece.offset for piece in sequence] == offsets
        assert end <= sequence[0].tier


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr("metrogauge.llm.tokens._REMEMBERED_WORDS", 3000)
    rng = random.Random(8)
    fragments = [
        *" " * 6,
        *"\n\t\r\xa0 　\x85\x1f'.1é語😀",
        "\n\n",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)),
        "",
    ]
    vocabulary = Vocabulary(file_name)
    encoder = Encoder(vocabulary.definition(), WordRules.of(vocabulary.definition()), 0)
    for batch in (
        slice(0, 1),
        slice(0, 600),
        slice(500, 600),
        slice(400, 2500),
        slice(2000, None),
    ):
        ids, counts = encoder.encode(pa.array(texts)[batch])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts[batch], vocabulary)


def test_fills_gaps_from_shorter_tiers_and_splits_only_when_needed(spark):
    lengths = {1: 26, 2: 6, 3: 7, 4: 3, 5: 2}
    docs = documents(
        spark, [(doc_id, " a" * (tokens - 1)) for doc_id, tokens in lengths.items()]
    )
    packed_df = pack_documents(docs, layout=PackingLayout((4, 8, 16)))
    assert rows_of(
        packed_df, "sequence_id", "offset", "tier", "doc_id", "start", "length"
    ) == [
        (0, 0, 16, 1, 0, 16),
        (1, 0, 16, 1, 16, 10),
        (1, 10, 16, 2, 0, 6),
        (2, 0, 8, 3, 0, 7),
        (2, 7, 8, 5, 0, 1),
        (3, 0, 4, 4, 0, 3),
        (3, 3, 4, 5, 1, 1),
    ]


def test_packs_shards_into_balanced_steps_with_minimal_padding(spark):
    rng = random.Random(9)
    rows = [(n, generate_text(n, int(rng.expovariate(1 / 9)))) for n in range(3000)]
    layout = PackingLayout((16, 32, 64), ranks=4, rank_tokens=128, shard_windows=2000)
    docs = documents(spark, rows)
    pieces = pack_documents(docs, layout=layout).collect()
    assert_valid_packing(pieces, rows)
    assert {piece.tier for piece in pieces} == {16, 32, 64}
    assert sorted(pack_documents(docs.coalesce(1), layout=layout).collect()) == sorted(
        pieces
    )

    sequences = group_pieces(pieces, lambda piece: piece.sequence_id, "offset")
    padded_shard_ids = [
        seq[0].sequence_id >> 32
        for seq in sequences
        if sum(piece.length for piece in seq) < seq[0].tier
    ]
    assert len(padded_shard_ids) == len(set(padded_shard_ids))
    total_max_cost = total_mean_cost = 0
    for step in group_pieces(pieces, lambda piece: piece.step_id, "offset"):
        assert len({piece.tier for piece in step}) == 1
        costs = [
            sum(piece.length**2 for piece in step if piece.rank == rank)
            for rank in range(4)
        ]
        total_max_cost = total_max_cost + max(costs)
        total_mean_cost = total_mean_cost + np.mean(costs)
    assert total_max_cost / total_mean_cost < 1.05


def test_packs_edge_case_rows_and_skewed_duplicates_without_token_loss(
    spark, tiny_tasks
):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, generate_text(1, 100_000)),
        *[(4, "again")] * 30,
    ]
    assert_valid_packing(pack_documents(documents(spark, rows)).collect(), rows)


def test_upsampled_copies_are_numbered_without_extra_shuffle_and_never_share_a_step(
    spark, capsys
):
    rows = [(n, generate_text(n, n % 50)) for n in range(200) for _ in range(1 + n % 3)]
    packed_df = pack_documents(
        make_df(spark, "doc_id bigint, text string", rows),
        layout=PackingLayout((16, 64), 2, 64, 99),
    )
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    pieces = packed_df.collect()
    assert_valid_packing(pieces, rows)
    assert {(piece.doc_id, piece["copy"]) for piece in pieces} == {
        (n, c) for n in range(200) for c in range(1 + n % 3)
    }
    assert all(
        len({p["copy"] for p in step}) == 1
        for step in group_pieces(pieces, lambda piece: piece.step_id, "offset")
    )


def test_sequences_are_assembled_and_padded(spark):
    packed_df = pack_documents(
        documents(spark, [(1, " a a"), (2, None)]),
        Vocabulary(end_id=70_000),
        PackingLayout((6,)),
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        257,
        257,
        70_000,
        70_000,
        0,
        0,
    ]
    assert sequence.boundaries == [3, 4]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0
