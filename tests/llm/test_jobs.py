"""Run the jobs on the sample tables and compare the results with the reference implementations."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import jobs
from fieldtally.llm.__main__ import main
from tests.llm import plain
from tests.llm.corpus import assert_rows_equal
from tests.support import create_df, collect_rows


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(sorted(table(sample_dir, "documents", "doc_id", "text")))


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, texts):
    items = [item.upper() for (item,) in table(sample_dir, "benchmark", "text")]
    expected = (
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in texts.items()
    )
    assert_rows_equal(
        jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_url_verdicts_cover_all_pages_and_block_distrusted_hosts_without_a_rule(
    spark, sample_dir
):
    verdicts = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:1] for row in verdicts) == sorted(
        table(sample_dir, "pages", "page_id")
    )
    assert {(row.distrust > 0, row.verdict) for row in verdicts if not row.rule} == {
        (True, "block"),
        (False, "allow"),
    }


def test_quality_classifier_beats_majority_baseline_on_holdout(
    spark, sample_dir, texts
):
    scores = {
        row.doc_id: row for row in jobs.quality_scores(spark, sample_dir).collect()
    }
    assert {n: row.held_out for n, row in scores.items()} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in texts
    }
    labels = [
        (n, quality)
        for n, quality in table(sample_dir, "labels", "doc_id", "quality")
        if scores[n].held_out
    ]
    errors = sum(scores[n].predicted != quality for n, quality in labels)
    assert errors <= sum(quality == 0 for _, quality in labels) / 2


def test_token_shards_match_reference_tokenizer(spark, sample_dir, texts):
    sequences = [
        np.array([*ids, jobs.EOS_TOKEN_ID], "<u4")
        for ids in plain.reference_token_ids(list(texts.values()))
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    assert_rows_equal(
        jobs.token_shards(spark, sample_dir),
        zip(texts, offsets, map(len, sequences), map(zlib.crc32, sequences)),
    )


def test_repeated_passages_are_removed(spark, sample_dir, texts):
    results = zip(texts, plain.remove_repeated_spans(list(texts.values()), 400))
    expected = (
        (n, size, size - len(deduped), len(spans), sha256_hex(deduped))
        for n, (size, spans, deduped) in results
    )
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)


def test_near_duplicates_are_grouped(spark, sample_dir, texts):
    rows = [(doc_id, plain.simhash(text)) for doc_id, text in texts.items()]
    expected = (
        (n, f"{bits:016x}", component_id)
        for (n, bits), component_id in zip(rows, plain.min_component_ids(rows))
    )
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir), expected)


def test_secrets_are_counted_and_listed(spark, sample_dir, texts):
    findings = jobs.secret_findings(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in findings) == list(texts)
    for row in findings:
        spans = plain.find_pattern_secrets(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[1:5] == (*counts, sha256_hex(",".join(formatted_spans)))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
        assert bool(row.spans) == bool(spans)


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample_dir, texts):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    assert {n: row[1:6] for n, row in verdicts.items()} == {
        n: plain.text_counts(text) for n, text in texts.items()
    }
    labels = [
        (verdicts[n], quality)
        for n, quality in table(sample_dir, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean([row.kept == quality for row, quality in labels if not row.base_failed])
        > 0.99
    )


def test_bpe_matches_tiktoken_and_round_trips(spark, sample_dir, texts):
    encoded = (
        (n, text, plain.rank_encoder().encode_ordinary(text))
        for n, text in texts.items()
    )
    expected = (
        (n, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for n, text, ids in encoded
    )
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_cli_builds_chats_from_messages_table(spark, tmp_path):
    # Synthetic messages.
    rows = [
        ("a", 1, "user", "Is it raining?"),
        ("b", 2, "assistant", "> Is it raining?\nNo."),
    ]
    messages_df = create_df(
        spark, rows, "message_id string, sent_at int, role string, text string"
    )
    messages_df.write.parquet(str(tmp_path / "messages.parquet"))
    main(["quoted_chats", "--data", str(tmp_path), "--output", str(tmp_path / "chats")])
    chats_df = spark.read.parquet(str(tmp_path / "chats"))
    assert_rows_equal(
        chats_df.select("conversation_id", "turns.text"),
        [("a", ["Is it raining?", "No."])],
    )
