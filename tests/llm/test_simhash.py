import itertools
import random
import re
import string

import pytest
import xxhash

from metrogauge.llm.hamming import (
    choose_segments,
    find_hamming_edges,
    split_fingerprint,
)
from metrogauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text, size=4):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1 if words else 0))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows):
    simhashes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    ]
    return sorted(
        (doc_id, simhashes[doc_id], group_id)
        for doc_id, group_id in find_connected_components(simhashes, edges).items()
    )


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference(size):
    texts = [
        "",
        " \n",
        "One",
        "É\xa0b\x1cC\x0bd",
        "a b c d e",
        "a a a a a a b",
        generate_text(1, 50_000),
    ]
    texts += ["far" + " " * 600_000 + "apart", "a b c" + " " * 600_000 + "d e"]
    assert [fingerprint(text, size) & UINT64_MASK for text in texts] == [
        reference_fingerprint(text, size) for text in texts
    ]


def test_segment_radii_cover_max_hamming_distance():
    for segment_count, distance in itertools.product(range(2, 9), range(9)):
        assert (
            sum(
                segment.radius + 1
                for segment in split_fingerprint(segment_count, distance)
            )
            == distance + 1
        )


@pytest.mark.parametrize(
    ("fingerprints", "balls"),
    [(10, [1, 22, 23]), (10**7, [1, 22, 23]), (10**11, [33, 529])],
)
def test_chooses_expected_hamming_ball_sizes_for_corpus_size(fingerprints, balls):
    assert [
        len(segment.ball()) for segment in choose_segments(fingerprints, 4)
    ] == balls


@pytest.mark.parametrize(("segment_count", "cell_size"), [(2, 1024), (3, 4), (4, 40)])
def test_connected_components_match_brute_force(
    spark, tiny_tasks, segment_count, cell_size
):
    rng = random.Random(segment_count)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        for value in values
    ]
    values += [rng.getrandbits(21) for _ in range(150)]
    signed = sorted({value - (1 << 63) for value in values})
    reference_edges = [
        (a, b)
        for a, b in itertools.combinations(signed, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 4
    ]
    edges_df = find_hamming_edges(
        make_df(spark, "fingerprint bigint", [(v,) for v in signed]),
        4,
        segment_count,
        cell_size,
    )
    assert find_connected_components(
        signed, edges_df.collect()
    ) == find_connected_components(signed, reference_edges)


def test_dense_cluster_produces_sparse_edges(spark):
    rows = [(1 << a | 1 << b,) for a, b in itertools.combinations(range(21), 2)]
    assert find_hamming_edges(
        make_df(spark, "fingerprint bigint", rows), 4
    ).count() < 5 * len(rows)


def test_groups_match_brute_force_with_many_exact_duplicates(spark, tiny_tasks):
    texts = (
        [generate_text(n % 10, 400) + f" ending {n}" for n in range(40)]
        + [generate_text(99, 50)] * 22
        + [None, "", " ", "x"]
    )
    expected = reference_duplicate_groups(enumerate(texts))
    assert len({group_id for *_, group_id in expected}) < len(
        {simhash for _, simhash, _ in expected}
    )
    groups = rows_of(find_near_duplicates(documents(spark, list(enumerate(texts)))))
    assert [
        (doc_id, simhash & UINT64_MASK, group_id)
        for doc_id, simhash, group_id in groups
    ] == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        [(1, "a b"), (1, "a b"), (None, "A  B"), (None, "c"), (2, "a B"), (2, "d")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a b"),
        (2, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
