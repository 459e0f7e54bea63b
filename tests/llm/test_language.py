import numpy as np
import pytest

from metrogauge.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from metrogauge.session import BROADCAST_BYTES_CONF, temporary_settings
from tests.llm.corpus import documents, generate_text
from tests.llm.plain import ngrams
from tests.support import rows_of

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

# Use ten synthetic languages so that the language bitmasks span more than one byte.
SYLLABLES = {f"l{c}": f"{c}a {c}e {c}i o{c} u{c} an es" for c in "bdfgkmpñж語"}


@pytest.fixture(scope="module")
def training():
    return [
        (n, generate_text(n, 3000, syllables), lang)
        for n, (lang, syllables) in enumerate(SYLLABLES.items())
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    edge_cases = [(None, None, "silent"), (90, "123", "silent"), (91, "zyx zyx", None)]
    return train_language_model(
        documents(spark, training + edge_cases, LABELLED_DOCUMENTS_SCHEMA)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.filters(0).languages == tuple(sorted(SYLLABLES))
    labels = list(SYLLABLES) * 5
    docs = documents(
        spark,
        [
            (n, generate_text(100 + n, 12, SYLLABLES[lang]).upper())
            for n, lang in enumerate(labels)
        ],
    )
    predictions = rows_of(identify_languages(docs, model))
    assert [language for _, language, _ in predictions] == labels
    assert all(0.9 < score <= 1 for *_, score in predictions)


def test_match_rates_equal_those_of_exact_ngram_sets(spark, training):
    filters = train_language_model(
        documents(spark, training, LABELLED_DOCUMENTS_SCHEMA), min_contrast=0
    ).filters(0)
    ngrams_by_lang = {lang: set(ngrams(text)) for _, text, lang in training}
    texts = [
        "A",
        "Baba, 12 deod-ñañe!",
        generate_text(50, 40_000, SYLLABLES["lb"])
        + " "
        + generate_text(51, 30_000, "zy xy ka"),
    ]
    profiles = [ngrams_by_lang[lang] for lang in filters.languages]
    expected = [
        [np.mean([gram in profile for gram in grams]) for profile in profiles]
        for grams in map(ngrams, texts)
    ]
    assert filters.shares(texts) == pytest.approx(np.array(expected), abs=1e-6)


def test_false_positives_do_not_inflate_saturated_filter_score(model):
    filters = model.filters(0)
    saturated_bits = np.random.default_rng(1).random(filters.masks.shape[1]) < 0.9
    masks = (filters.masks[:1] & 1) | (saturated_bits.astype(np.uint8) << 1)
    filter_pair = LanguageFilters(
        ("lb", "crowded"), filters.orders, masks, np.array([0, 0.9**3])
    )
    text = (
        generate_text(1, 300, SYLLABLES["lb"])
        + " "
        + generate_text(2, 400, " ".join("chjlqrtvwxyz"))
    )
    ((true_lang_score, saturated_score),) = filter_pair.shares([text])
    assert saturated_score < 0.25 < true_lang_score < 0.9**3


def test_handles_edge_case_texts(spark, model):
    digit_prefixed = "12 " * 300_000 + "baba"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 … ½ ́"),
            (4, "ωωω"),
            (None, digit_prefixed),
            (None, digit_prefixed),
        ],
    )
    assert rows_of(
        identify_languages(docs, model), "doc_id", "language", "round(score)"
    ) == [
        *[(None, "lb", 1)] * 2,
        *[(n, "und", 0) for n in (1, 2, 3)],
        (4, "lb", 0),
    ]
    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert rows_of(filtered_df, "doc_id", "verdict") == [(None, "extra")] * 2


def test_language_is_undetermined_without_training_data(spark):
    empty_model = train_language_model(documents(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert rows_of(
        identify_languages(documents(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), empty_model).count() == 0


def test_large_model_is_split_into_groups_without_changing_predictions(spark):
    letters = [chr(0x4E00 + n) for n in range(300)]
    docs = documents(
        spark,
        [
            (n, generate_text(n, 20, f"{c}a {c}e {c}"), f"l{n:03}")
            for n, c in enumerate(letters)
        ],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    multi_group_model = train_language_model(docs)
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: 64 << 20}):
        single_group_model = train_language_model(docs)
    assert (multi_group_model.groups, single_group_model.groups) == (2, 1)
    predictions = rows_of(identify_languages(docs, multi_group_model))
    assert [row[:2] for row in predictions] == rows_of(docs, "doc_id", "lang")
    assert predictions == rows_of(identify_languages(docs, single_group_model))
