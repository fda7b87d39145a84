"""Jobs that run the text operators on a directory of tables, each stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html) and ``messages`` (message_id, sent_at, role, text). Jobs return
digests of large outputs so that two runs can be compared; the underlying operators return the full outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fieldtally.llm import (
    bpe,
    decontamination,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
)
from fieldtally.llm.quotations import build_chats
from fieldtally.llm.token_store import read_tokens, write_tokens
from fieldtally.llm.url_filter import UrlRule, evaluate_urls
from fieldtally.sources.scratch import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR`` on the submitting machine."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.detect_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust propagated to its host."""
    return evaluate_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with one fold of labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    metadata = [floor(log2("n_chars"))]
    scores = quality_classifier.score_documents(
        docs, quality_classifier.train_classifier(docs, labels, metadata), metadata
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``target`` (default: scratch space), then read them back and checksum each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = target or scratch_path(spark, "tokens")
    write_tokens(
        docs, output_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return read_tokens(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize the removed and retained bytes of each document."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near-duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of pattern matches and a high-entropy count."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(secret_scan.build_training_samples(docs))
    findings = secret_scan.find_secrets(docs, model)
    high_entropy_spans = F.filter(
        "spans", lambda span: span.bits_per_char >= model.min_bits_per_char
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(high_entropy_spans).cast("bigint").alias("n_read_as_random"),
    )


def quoted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversations from quoted text, with messages in reply order and quotes stripped."""
    return build_chats(read_table(spark, data_dir, "messages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's metrics against the base rules and the adaptive cutoffs for its language and source."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """BPE-encode documents and return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``."""
    vocabulary = bpe.read_vocabulary(
        docs.sparkSession, tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    return bpe.encode_documents(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
