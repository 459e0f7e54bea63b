import itertools
import random

import pytest

from metrogauge.llm.line_dedup import deduplicate_text_units
from metrogauge.llm.text_units import iter_phrase_units
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of


def test_removes_later_duplicate_lines_and_reports_original_offsets(spark):
    docs = documents(
        spark,
        [
            (2, "😀 own\nThe  ＳAME line\r\nok\nend"),
            (1, "ok\nthe same line\nthe same line"),
        ],
    )
    assert rows_of(deduplicate_text_units(docs, min_chars=5)) == [
        (1, "ok\nthe same line\n", 13, [(17, 30, 1, 3)]),
        (2, "😀 own\nend", 19, [(6, 22, 1, 3), (22, 25, 1, 0)]),
    ]


def test_deduplicates_paragraphs_in_rank_order(spark):
    rows = [(1, "a\nb\n\nc", None), (2, "x\n \n\na b\n\nb", 5), (3, "c\n\na\nb", 9)]
    docs = documents(spark, rows, "doc_id bigint, text string, crawled int")
    deduped_df = deduplicate_text_units(
        docs, unit="paragraph", min_chars=1, rank_col="crawled"
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (1, ""),
        (2, "x\n \n\na b\n\nb"),
        (3, "c\n\n"),
    ]


def test_matches_reference_on_skewed_data(spark, tiny_tasks):
    rng = random.Random(6)
    lines = (
        [generate_text(n, 8) + "\n" for n in range(150)]
        + ["a footer that a third of all lines are\n"] * 75
        + ["hi\n"] * 9
    )
    lines_by_doc = [
        rng.choices(lines, k=20_000 if n == 30 else rng.randint(0, 9))
        for n in range(40)
    ]
    seen, expected = set(), []
    for n, doc_lines in enumerate(lines_by_doc):
        unique_lines = []
        for line in doc_lines:
            if line not in seen:
                unique_lines.append(line)
            seen.add(line)
        expected.append(
            (
                n,
                "".join(unique_lines),
                len("".join(doc_lines)) - len("".join(unique_lines)),
            )
        )
    deduped_df = deduplicate_text_units(
        documents(
            spark, [(n, "".join(doc_lines)) for n, doc_lines in enumerate(lines_by_doc)]
        )
    )
    assert rows_of(deduped_df.drop("removed")) == expected


@pytest.mark.parametrize("others", [0, 300], ids=["crowded", "ordinary"])
def test_deduplicates_frequent_short_lines_and_keeps_rare_ones(spark, others):
    texts = [
        "a\nMenu\nb\nyes",
        "c\nMENU\nd\nyes",
        "menu\ne",
        "f\nha\nha\nha\n",
        "\n".join(make_numbered_strings("own", others)),
    ]
    deduped_df = deduplicate_text_units(documents(spark, list(enumerate(texts))))
    assert rows_of(deduped_df) == [
        (0, texts[0], 0, []),
        (1, "c\nd\nyes", 5, [(2, 7, 0, 2)]),
        (2, "e", 5, [(0, 5, 0, 2)]),
        (3, "f\nha\n", 6, [(5, 8, 3, 2), (8, 11, 3, 2)]),
        (4, texts[4], 0, []),
    ]


def test_removes_rare_short_duplicates_adjacent_to_other_duplicates(spark):
    original = "one\ntwo\na line that is long enough\nthree\napart\nroses are red\nviolets are blue"
    copies = [
        "own\none\ntwo\n\na line that is long enough\nthree\nnew\napart",
        "roses are red\nviolets are blue",
    ]
    deduped_df = deduplicate_text_units(
        documents(spark, list(enumerate([original, *copies])))
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, original),
        (1, "own\n\nnew\napart"),
        (2, ""),
    ]


def test_passage_dedup_ignores_min_chars(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "x a b c d y")])
    assert rows_of(
        deduplicate_text_units(docs, passage_words=4), "doc_id", "removed_chars"
    ) == [(1, 0), (2, 6)]


def make_numbered_strings(prefix, count):
    return [f"{prefix}x{n}" for n in range(count)]


def test_removes_duplicate_passages_within_lines_and_preserves_other_text(
    spark, tiny_tasks
):
    passages = [make_numbered_strings(f"é{size}", size) for size in (50, 51, 60, 300)]
    originals = [" ".join(["😀", *passage, "end"]) for passage in passages]
    copies = [
        " ".join(
            [
                *make_numbered_strings(f"a{n}", n),
                *map(str.upper, passages[n % 4]),
                *make_numbered_strings(f"z{n}", 30),
            ]
        )
        for n in range(24)
    ]
    quotation = " ".join(
        [
            *make_numbered_strings("before", 40),
            *passages[3][100:125],
            *make_numbered_strings("after", 40),
        ]
    )
    texts = [*originals, *copies, quotation]
    docs = documents(spark, list(enumerate(texts)))
    deduped_rows = sorted(deduplicate_text_units(docs, passage_words=50).collect())

    assert [row.text for row in deduped_rows if not row.removed] == [
        *originals,
        quotation,
    ]
    for row in deduped_rows[4:-1]:
        ((start, end, original_id, original_offset),) = row.removed
        text, passage = texts[row.doc_id], passages[row.doc_id % 4]
        assert (row.text, row.removed_chars, original_id) == (
            text[:start] + text[end:],
            end - start,
            row.doc_id % 4,
        )
        assert texts[original_id][original_offset:].startswith(text[start:end].lower())
        assert len(text[start:end].split()) >= max(len(passage) - 48, 26)
    assert deduplicate_text_units(docs).filter("removed_chars > 0").isEmpty()


@pytest.mark.parametrize("passage_words", [1, 7, 50])
def test_phrase_digests_are_independent_of_position_and_line_breaks(passage_words):
    words = make_numbered_strings("w", 40_000)
    phrases = list(iter_phrase_units(" ".join(words), passage_words))
    shifted_phrases = list(
        iter_phrase_units(
            "\n".join([*make_numbered_strings("lead", 777), *words]), passage_words
        )
    )
    assert [digest for digest, *_ in phrases] == [
        digest for digest, *_ in shifted_phrases[-len(phrases) :]
    ]
    assert all(
        start < next_start <= end
        for (_, start, end), (_, next_start, _) in itertools.pairwise(phrases)
    )


def test_handles_nulls_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [(1, "line"), (1, "line"), (None, "line"), (2, None), (3, ""), (4, "\n\n")],
    )
    deduped_df = deduplicate_text_units(docs, min_chars=0)
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, ""),
        (1, ""),
        (1, "line"),
        (2, ""),
        (3, ""),
        (4, "\n\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_text_units(documents(spark, [])).collect() == []
