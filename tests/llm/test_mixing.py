import random
from collections import Counter, defaultdict

import pytest

from metrogauge.llm.mixing import Mixture, mix_sources, plan_mixture
from tests.llm.corpus import documents
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_capped_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping sources and redistributing the rest until none exceeds ``max_epochs``."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name, share in shares.items()
            if share > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_its_target(spark, tiny_tasks):
    rng = random.Random(2)
    names = ["B", "a", "blank", "hot", "é", "😀", None]
    sources = ["hot"] * 4 + ["B", "a", "é", "😀", None]
    rows = [(n, "w\t " * rng.randint(0, 30), rng.choice(sources)) for n in range(300)]
    rows += [(300, None, "blank"), (301, " ", "blank"), (302, "w " * 2000, "a")]
    mixture = Mixture((5, 2, 1), budget=1.5, max_epochs=2, fan_in=6)
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    plan = sorted(plan_mixture(docs, mixture).collect())

    assert [row.size for row in plan] == [
        len((text or "").split()) for _, text, _ in rows
    ]
    sizes = {
        name: sum(row.size for row in plan if row.source == name) for name in names
    }
    targets = reference_capped_targets(sizes, dict(zip(names, [5, 2, 1] * 3)), 1.5, 2)
    for name in names:
        source_rows = [row for row in plan if row.source == name]
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - targets[name] / sizes[name]) < 1
            for row in source_rows
            if row.size
        )
    assert sorted(plan_mixture(docs.coalesce(1), mixture).collect()) == plan


def test_sampling_probability_is_independent_of_document_size(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('w ', INT(pow(5, id % 3))) AS text", "'s' AS source"
    )
    copies_by_size = defaultdict(list)
    for row in plan_mixture(docs, Mixture([1], budget=1.3)).collect():
        copies_by_size[row.size].append(row.copies)
    assert [
        sum(counts) / len(counts) for counts in copies_by_size.values()
    ] == pytest.approx([1.3] * 3, abs=0.03)


def test_named_weights_upsample_and_drop_whole_rows(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "x y", "a"),
        (2, "x y z", None),
        (3, "x y z", "unlisted"),
    ]
    docs = documents(spark, [*rows, (4, None, "a")], DOCUMENTS_SCHEMA)
    mixed_df = mix_sources(docs, Mixture({"a": 4, None: 1}, budget=1.25))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(rows_of(mixed_df, "doc_id", "copies")) == {
        (1, "extra"): 4,
        (None, "extra"): 2,
        (2, "extra"): 1,
    }


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "x", "a"), (2, "x " * 200_000, "b")], DOCUMENTS_SCHEMA)
    plan_df = plan_mixture(docs, Mixture([1], budget=9, max_epochs=2))
    assert rows_of(plan_df, "target", "taken") == [(2, 2), (400_000, 400_000)]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mixture(documents(spark, [], DOCUMENTS_SCHEMA), Mixture([1])).count() == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="no negative"):
        Mixture([1, -1])
