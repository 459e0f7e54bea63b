"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the dataset directory. All stages except the last
preserve the input columns, including any extra ones. Every stage processes text of any length without truncation,
treats rows with null or duplicate IDs as separate documents, and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from metrogauge.llm.batches import use_small_batches
from metrogauge.llm.exact_dedup import drop_exact_duplicates
from metrogauge.llm.language import filter_known_languages, train_language_model
from metrogauge.llm.mixing import mix_sources
from metrogauge.llm.packing import pack_documents
from metrogauge.llm.queries import TRAINING_MIXTURE, read_table, with_checksums
from metrogauge.llm.simhash import drop_near_duplicates
from metrogauge.session import scratch_folder

logger = logging.getLogger(__name__)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents in a known language.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped, and
    unlabelled documents can be kept. If no language can be learned, log a warning and return the input unchanged.
    """
    model = train_language_model(docs)
    if not model.groups:
        logger.warning(
            "No labelled text has a letter, so no document is judged by its language."
        )
        return docs
    return filter_known_languages(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID.

    Null text is treated as empty, null IDs sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the smallest ID in each cluster.

    Null and blank texts form a single cluster, null IDs sort last, and identical rows are reduced to one.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled copies keep their ID.

    A null source is treated as its own source. Null and blank texts are dropped because they contain no words.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk. ``copy`` distinguishes copies of a document.

    Null or empty text is packed as just the end token ID. Long text is split into as many chunks as needed.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
