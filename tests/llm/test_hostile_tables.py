"""Run every job on pathological Parquet tables. All data is synthetic or deliberately corrupted."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fieldtally.llm import jobs
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_rows_equal, generate_text
from tests.support import create_df

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
LONG_TEXT_LENGTH = 60_000
FIRST, SECOND, LEAKED = (
    generate_text(random.Random(seed), 150).encode() for seed in range(3)
)
TEXTS = {
    SMALLEST_ID: FIRST + b" \xff broken \xfe",
    LARGEST_ID: SECOND,
    0: LEAKED + b" \xff",
    1: b"z" * LONG_TEXT_LENGTH,
    2: b" " * LONG_TEXT_LENGTH,
    3: b"\n" * LONG_TEXT_LENGTH,
    4: b">" * LONG_TEXT_LENGTH,
    5: b"<a " * LONG_TEXT_LENGTH,
    6: b"token=" * (LONG_TEXT_LENGTH // 6),
    None: None,
}
DOCUMENT_JOBS = [
    jobs.benchmark_leaks,
    jobs.quality_scores,
    jobs.token_shards,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.secret_findings,
    jobs.quality_verdicts,
    jobs.bpe_round_trip,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    df = create_df(spark, TEXTS.items(), "id long, raw binary").selectExpr(
        "id", "string(raw) AS text"
    )
    tables = {
        "documents": df.selectExpr(
            "id doc_id",
            "text",
            "string(NULL) lang",
            "string(x'ff') source",
            "id n_chars",
        ),
        "benchmark": df.filter("id IS NULL OR id BETWEEN 0 AND 4").selectExpr(
            "id item_id", "text"
        ),
        "labels": df.selectExpr("id doc_id", "int(id % 3) quality"),
        "pages": df.selectExpr("id page_id", "'http://' || text url", "text html"),
        "messages": df.selectExpr(
            "id message_id", "id sent_at", "string(NULL) role", "text"
        ),
    }
    path = tmp_path_factory.mktemp("hostile")
    extra_columns = [lit(1).alias(name.upper()) for name in CONFLICTING_COLUMNS]
    for name, table_df in tables.items():
        table_df.select("*", *extra_columns).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_returns_one_row_per_document(spark, folder, job):
    assert sorted(
        map(repr, job(spark, folder).toArrow()["doc_id"].to_pylist())
    ) == sorted(map(repr, TEXTS))


def test_every_page_is_allowed(spark, folder):
    assert_rows_equal(
        jobs.url_verdicts(spark, folder).select("page_id", "verdict"),
        ((page_id, "allow") for page_id in TEXTS),
    )


def test_every_message_starts_its_own_conversation(spark, folder):
    assert_rows_equal(
        jobs.quoted_chats(spark, folder).select("conversation_id", "n_turns"),
        ((n, 1) for n in TEXTS),
    )


def test_pipeline_keeps_prose_and_replaces_invalid_utf8(spark, folder):
    sanitized = (
        (n, TEXTS[n].decode(errors="replace").encode())
        for n in (SMALLEST_ID, LARGEST_ID)
    )
    result_df = corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256")
    assert_rows_equal(
        result_df, ((n, sha256(text).hexdigest()) for n, text in sanitized)
    )
