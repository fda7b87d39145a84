"""Check that each pipeline stage removes only the content it targets. The texts and the password are synthetic."""

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df


@pytest.fixture
def item(draw) -> str:
    return generate_text(draw, 30)


@pytest.fixture
def folder(spark, tmp_path, item) -> str:
    create_df(
        spark, [(1, item), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, item, draw):
    original = generate_text(draw, 3_000)
    prefix = generate_text(draw, 60)
    suffix = generate_text(draw, 60)
    rows = [
        (1, original),
        (2, f"{original} more"),
        (3, generate_text(draw, 100).replace(" ", "### ")),
        (4, f"{generate_text(draw, 100)} {item}"),
        (5, f"{prefix} password: hunter2hunter2 {suffix}"),
        *edge_case_rows(),
    ]
    valid_ids = [-6, None, -8, -8, -9]
    expected_ids = [
        [1, 2, 4, 5, -9, *valid_ids],
        [1, 4, 5, *valid_ids],
        [1, 5, *valid_ids],
        [1, 5, *valid_ids],
    ]
    docs_df = input_df = create_documents_df(spark, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), doc_ids in zip(filters, expected_ids, strict=True):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(doc_ids))

    redacted = {
        (n, text.replace("hunter2hunter2", "[SECRET]"))
        for n, text in rows
        if text and n in expected_ids[-1]
    }
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        ((n, text, len(text)) for n, text in redacted),
    )
    encoded_df = encode(spark, docs_df, folder).select("doc_id", "ids")
    assert_rows_equal(
        encoded_df,
        ((n, plain.rank_encoder().encode_ordinary(text)) for n, text in redacted),
    )


def test_pipeline_handles_empty_input(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.count(), result_df.columns) == (
        0,
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
    )
