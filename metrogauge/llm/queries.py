"""Queries that run each training-data operator on a full dataset table with its standard settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.llm.chat import rotate_perspectives
from metrogauge.llm.exact_dedup import find_exact_duplicates
from metrogauge.llm.language import identify_languages, train_language_model
from metrogauge.llm.line_dedup import deduplicate_text_units
from metrogauge.llm.main_text import extract_main_text
from metrogauge.llm.mixing import Mixture, plan_mixture
from metrogauge.llm.packing import pack_documents
from metrogauge.llm.secrets import GENERIC_RULES, find_secrets
from metrogauge.llm.simhash import find_near_duplicates
from metrogauge.llm.token_pairs import index_token_pairs
from metrogauge.llm.top_k import quantize, top_k_search
from metrogauge.llm.warc_reader import read_warc, resolve_revisits
from metrogauge.llm.warc_writer import extract_page_id, write_warc
from metrogauge.session import scratch_folder
from metrogauge.sources.dataset import Dataset

TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).path(name))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of every conversation from each speaker's perspective, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, read them back and return each page's record metadata."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(read_warc(spark, warc_dir, payloads=False).records)
    return records.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the generic kinds and spans for all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; flag the rest as held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that occur in an earlier document, and report the removed positions."""
    return deduplicate_text_units(
        read_table(spark, data_dir, "documents"), passage_words=50, min_count=2
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its duplicate group, ignoring whitespace differences."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 256, 512 or 1024 tokens and return each piece's position and token checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a data loader can verify the packed pieces."""
    source_exprs = "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    return pieces.selectExpr(
        *source_exprs, "sequence_id", "offset", "tier", "step_id", "rank", "copy", "ids"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th vector by inner product, with embeddings quantized to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper inferred from all pages of the same host."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, including the corpus frequency of the links."""
    docs = read_table(spark, data_dir, "documents")
    index = index_token_pairs(
        docs, store_groups_as=lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return index.scores().selectExpr(
        "doc_id", *count_cols, "groups AS groups_sha256", "n_unshared"
    )
