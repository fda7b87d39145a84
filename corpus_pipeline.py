"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables. All but
the last stage preserve the input columns. The first stage drops null, empty and very short texts, and the second
removes duplicate rows. Null IDs, languages and sources pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fieldtally.llm.decontamination import drop_contaminated
from fieldtally.llm.jobs import encode_with_digests, read_table
from fieldtally.llm.quality_rules import drop_low_quality
from fieldtally.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    train_randomness_model,
)
from fieldtally.llm.simhash import drop_near_duplicates
from fieldtally.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded bytes."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
