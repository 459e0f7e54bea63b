"""Validate the built-in queries on a realistic dataset against SQL, brute-force references and held-out labels."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from metrogauge.llm import queries
from metrogauge.llm.warc_reader import read_warc
from metrogauge.sql_text import load_sql
from tests.llm import plain
from tests.llm.test_chat import collect_dialogues
from tests.llm.test_mixing import reference_capped_targets
from tests.llm.test_packing import group_pieces, reference_token_ids
from tests.llm.test_secrets import scan_without_prefilter
from tests.llm.test_simhash import reference_duplicate_groups
from tests.llm.test_token_pairs import reference_scores
from tests.support import assert_matches_sql, get_dataset_path, rows_of


@pytest.fixture(scope="module")
def data_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return {
        row.doc_id: row
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicate_groups, queries.nearest_vectors, queries.warc_round_trip],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), load_sql(query.__name__), data_dir)


@pytest.mark.parametrize(
    "query",
    [queries.chat_perspectives, queries.exact_duplicate_groups, queries.source_mixture],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, data_dir, capsys, monkeypatch, query
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_chat_perspectives(spark, data_dir):
    turns = queries.read_table(spark, data_dir, "conversations").collect()
    assert collect_dialogues(
        queries.chat_perspectives(spark, data_dir)
    ) == plain.render_perspectives(turns)


def test_warc_round_trip_matches_sequential_parser(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "crawl"))
    actual = rows_of(queries.warc_round_trip(spark, data_dir))
    pages = {
        page_id: page.encode()
        for page_id, page in rows_of(
            queries.read_table(spark, data_dir, "pages"), "page_id", "html"
        )
    }
    canonical_ids = {page: page_id for page_id, page in pages.items()}
    assert actual == [
        (page_id, len(page), base64.b32encode(hashlib.sha1(page).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[page] == page_id
            else ("revisit", canonical_ids[page])
        )
        for page_id, page in pages.items()
    ]

    archives = (tmp_path / "crawl").glob("part-*")
    records = [
        (path.name, *record)
        for path in archives
        for record in plain.parse_warc_records(path.read_bytes())
    ]
    assert {
        payload
        for *_, headers, payload in records
        if headers["WARC-Type"] == "response"
    } == set(canonical_ids)
    warc_rows = read_warc(spark, str(tmp_path / "crawl")).records.collect()
    assert {(Path(row.file).name, row.offset): row.payload for row in warc_rows} == {
        r[:2]: r[3] for r in records
    }


def test_secret_scan(spark, data_dir, docs):
    rows = queries.secret_scan(spark, data_dir).collect()
    assert len(rows) == len(docs)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in scan_without_prefilter(docs[row.doc_id].text)
        ]
        generic_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        counts = [generic_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:] == (
            *counts,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            ",".join(spans),
        )


def test_language_predictions_meet_held_out_accuracy_and_match_reference(
    spark, data_dir, docs
):
    rows = queries.language_predictions(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id].lang for row in held_out
    ) >= 0.98 * len(held_out)

    training_data = [
        (docs[row.doc_id].text, docs[row.doc_id].lang)
        for row in rows
        if not row.held_out
    ]
    expected_langs, expected_scores = zip(
        *plain.languages(training_data, [docs[row.doc_id].text for row in rows])
    )
    assert tuple(row.lang_pred for row in rows) == expected_langs
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=0.01)


def test_repeated_line_removal_trims_every_document_with_long_duplicate_passage(
    spark, data_dir, docs
):
    seen, duplicate_doc_ids = set(), set()
    for doc_id in sorted(docs):
        words = (docs[doc_id].text or "").split()
        shingles = {
            " ".join(words[start : start + 50]) for start in range(len(words) - 49)
        }
        if shingles & seen:
            duplicate_doc_ids.add(doc_id)
        seen |= shingles
    cleaned = sorted(queries.repeated_line_removal(spark, data_dir).collect())
    assert duplicate_doc_ids and duplicate_doc_ids <= {
        row.doc_id for row in cleaned if row.removed
    }
    assert [row.text for row in cleaned] == list(
        plain.deduplicate_texts((docs[doc_id].text for doc_id in sorted(docs)), 50)
    )


def test_packed_pieces(spark, data_dir, docs):
    tokens_by_doc = dict(
        zip(docs, reference_token_ids(row.text for row in docs.values()))
    )
    sequence_lengths = Counter()
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (
        sum(length not in (256, 512, 1024) for length in sequence_lengths.values()) <= 1
    )

    sequences = group_pieces(pieces, lambda piece: piece.sequence_id, "offset")
    actual = [
        (sequence[0].tier, tuple(piece[:3] for piece in sequence))
        for sequence in sequences
    ]
    assert sorted(actual) == sorted(
        plain.pack_sequences(
            {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
        )
    )


def test_near_duplicate_groups(spark, data_dir, docs):
    groups = reference_duplicate_groups(
        (doc_id, row.text) for doc_id, row in docs.items()
    )
    expected = [
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in groups
    ]
    assert rows_of(queries.near_duplicate_groups(spark, data_dir)) == expected


def test_source_mixture(spark, data_dir, docs):
    sizes_by_source = defaultdict(dict)
    for doc_id, row in docs.items():
        sizes_by_source[row.source][doc_id] = len(row.text.encode().split())
    totals = {
        source: sum(sizes_by_source[source].values())
        for source in sorted(sizes_by_source)
    }
    targets = reference_capped_targets(
        totals, dict(zip(totals, [5, 2, 1] * len(totals))), 1.5, 2
    )
    expected = [
        (doc_id, copies * doc_sizes[doc_id])
        for source, doc_sizes in sizes_by_source.items()
        for doc_id, copies in plain.pivotal_sample_counts(
            doc_sizes, targets[source] / totals[source]
        ).items()
    ]
    assert rows_of(
        queries.source_mixture(spark, data_dir), "doc_id", "taken"
    ) == sorted(expected)


def test_page_texts_match_article_element_blocks(spark, data_dir):
    expected = []
    for page_id, url, page in rows_of(queries.read_table(spark, data_dir, "pages")):
        blocks = re.split("<[^>]*>", re.search("<article>.*</article>", page, re.S)[0])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, data_dir)) == expected


def test_tokenizer_agreement(spark, data_dir, docs):
    scores, _ = reference_scores((doc_id, row.text) for doc_id, row in docs.items())
    digests = {
        row[0]: row[4] and hashlib.sha256(row[4].encode()).hexdigest() for row in scores
    }
    expected = [(*row[:4], *row[5:8], digests[row[0]], row[8]) for row in scores]
    assert rows_of(queries.tokenizer_agreement(spark, data_dir)) == sorted(expected)
