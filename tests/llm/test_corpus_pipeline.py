from collections import Counter

import corpus_pipeline
from metrogauge.llm.queries import read_table
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import assert_valid_packing
from tests.support import get_dataset_path, rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 600), "xx", "abc"[n % 3]) for n in range(30)]
    unlabelled = (None, generate_text(77, 600), None, None)
    unknown_language = [
        (40, None, "xx", "a"),
        (41, "12 34", "xx", "a"),
        (42, "ωψ χφ", None, "a"),
    ]
    exact_duplicates = [(50, clean[0][1].replace(" ", "\n"), "xx", "a"), clean[1]]
    near_duplicate = (60, clean[2][1].title() + " more", "xx", "b")
    docs = documents(
        spark,
        [*clean, unlabelled, *unknown_language, *exact_duplicates, near_duplicate],
        DOCUMENTS_SCHEMA,
    )

    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["language_id"] == Counter([*range(30), None, 1, 50, 60])
    assert ids_by_stage["exact_dedup"] == Counter([*range(30), None, 60])
    assert ids_by_stage["simhash_near_dedup"] == Counter([*range(30), None])
    # The word budget equals 46.5 documents: sources a and null are capped at 20 and 2; b and c split the rest 2:1.
    assert Counter(row.source for row in docs.collect()) == {
        "a": 20,
        "b": 16,
        "c": 8,
        None: 2,
    }
    assert_valid_packing(
        corpus_pipeline.packing(spark, docs, str(tmp_path)).collect(),
        rows_of(docs, "doc_id", "text"),
    )


def test_packs_realistic_table_with_very_long_text_without_truncation(spark, tmp_path):
    docs = read_table(spark, get_dataset_path("sf0.001"), "documents").drop("n_chars")
    docs = docs.union(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(-1, generate_text(1, 300_000), "xx", "a source of its own")],
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = dict(rows_of(docs, "doc_id", "text"))
    copies = {(piece.doc_id, piece["copy"]) for piece in pieces}
    assert (-1, 0) in copies
    assert len(copies) > len(texts)
    assert_valid_packing(pieces, [(doc_id, texts[doc_id]) for doc_id, _ in copies])


def test_skips_language_filter_for_unlabelled_corpus(spark, caplog):
    docs = documents(
        spark, [(1, "some text", None, "a"), (2, None, "xx", "a")], DOCUMENTS_SCHEMA
    )
    assert rows_of(corpus_pipeline.language_id(spark, docs, ""), "doc_id") == [
        (1,),
        (2,),
    ]
    assert "no document is judged" in caplog.text


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
