import re

import pytest
from pyspark.sql import functions as F

from metrogauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of

LONG_TEXT = generate_text(1, 100_000)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 2], ids=["sha256", "colliding"]
)
def test_duplicate_groups_match_brute_force_on_skewed_data(spark, tiny_tasks, digest):
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        "a\x0bb",
        "A b",
        " a b",
        "a\xa0b",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    texts += ["hot"] * 20 + [generate_text(n % 20, 5) for n in range(27)]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        (n, normalized.index(text), normalized.count(text), normalized.index(text) == n)
        for n, text in enumerate(normalized)
    ]
    groups_df = find_exact_duplicates(
        documents(spark, list(enumerate(texts))), digest=digest, salts=2
    )
    assert rows_of(groups_df.drop("digest")) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "a"), (2, "c")],
    )
    assert rows_of(find_exact_duplicates(docs).drop("digest")) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (2, 2, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows_of(deduped_df, "doc_id", "text", "key") == [
        (None, "b", "extra"),
        (1, "a", "extra"),
        (2, "c", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
