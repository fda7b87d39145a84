"""Tests for benchmark decontamination. The benchmark items and their deliberately edited copies are synthetic."""

import numpy as np

from fieldtally.llm.arrays import lengths_to_offsets, to_padded_matrix
from fieldtally.llm.decontamination import (
    drop_contaminated,
    detect_contamination,
    smith_waterman,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_rows

BENCHMARK = "item_id long, text string"


def test_smith_waterman_matches_reference(draw):
    def pad_rows(rows: list[list[int]], fill_value: int) -> np.ndarray:
        return to_padded_matrix(
            np.concatenate(rows), lengths_to_offsets(list(map(len, rows))), fill_value
        )

    queries, passages = (
        [draw.choices(range(2, 7), k=draw.randint(1, n)) for _ in range(300)]
        for n in (20, 60)
    )
    alignments = smith_waterman(pad_rows(queries, 0), pad_rows(passages, 1))
    for query, passage, score, start, end in zip(queries, passages, *alignments):
        assert (
            score
            == plain.local_alignment(query, passage)
            == plain.local_alignment(query, passage[start:end])
        )


def test_flags_exact_edited_and_partial_copies_but_not_clean_documents(
    spark, draw, tiny_batches
):
    item, long_item, null_id_item = (
        generate_text(draw, length).split() for length in (40, 500, 20)
    )
    copies = {
        1: item,
        2: [f"{word.upper()}!!" for word in item],
        3: ["other" if i % 4 == 0 else word for i, word in enumerate(item)],
        4: [word for i, word in enumerate(item) if i % 5],
        5: [f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(item)],
        6: item[20:] + item[:20],
        7: long_item[-15:],
        8: null_id_item,
        9: ["“北京是中国的首都吗”"],
    }
    negatives = {20: item[:6], 21: draw.sample(item, len(item)), 22: ["yes", "indeed"]}
    rows = [
        (n, " ".join([generate_text(draw, 200), *words, generate_text(draw, 30)]))
        for n, words in (copies | negatives).items()
    ]
    items = [
        (12, item),
        (11, item),
        (13, long_item),
        (None, null_id_item),
        (14, ["北京是中国的首都吗？"]),
        (15, negatives[22]),
    ]
    benchmark_df = create_df(
        spark,
        [*((n, " ".join(words)) for n, words in items), (16, None), (17, "")],
        BENCHMARK,
    )

    results = detect_contamination(
        create_documents_df(spark, rows + edge_case_rows()), benchmark_df
    ).collect()
    assert len(results) == len(rows + edge_case_rows())
    flagged = {row.doc_id: row for row in results if row.contaminated}
    assert {n: row.item_id for n, row in flagged.items()} == dict.fromkeys(
        range(1, 7), 11
    ) | {7: 13, 8: None, 9: 14}
    assert flagged[1][3:] == flagged[2][3:] == (80, 1.0, 200, 240)
    assert (
        0.6 < flagged[3].similarity < flagged[4].similarity < flagged[5].similarity < 1
    )


def test_detects_item_with_high_document_frequency(spark, draw, cluster_like):
    template = "Choose the best answer below:"
    items = [
        (item_id, f"{template} {generate_text(draw, 25)}") for item_id in range(40)
    ]
    edited = " ".join(
        "other" if i % 6 == 5 else word for i, word in enumerate(items[3][1].split())
    )
    rows = [
        (doc_id, f"{generate_text(draw, 40)} {template if doc_id % 3 else edited}")
        for doc_id in range(600)
    ]
    docs_df = create_documents_df(spark, [*rows, rows[0], rows[1]])
    assert_rows_equal(
        drop_contaminated(docs_df, create_df(spark, items, BENCHMARK)),
        collect_rows(docs_df.filter("doc_id % 3 > 0")),
    )


def test_detects_copies_when_many_items_share_text(spark, draw, cluster_like):
    templates = {
        size: [generate_text(draw, 12) for _ in range(3)] for size in (16, 17, 300)
    }

    def make_variant(size: int, number: int) -> str:
        return f" {number} ".join(templates[size])

    items = [
        (1_000 * size + number, make_variant(size, number))
        for size in templates
        for number in range(size)
    ]
    near_copies = [
        (size, f"{generate_text(draw, 50)} {make_variant(size, 999)}")
        for size in templates
    ]
    exact_copies = [(-size, make_variant(size, size - 1)) for size in templates]
    too_short = (0, " ".join(templates[300][0].split()[:7]))
    result_df = detect_contamination(
        create_documents_df(spark, [*near_copies, *exact_copies, too_short]),
        create_df(spark, items, BENCHMARK),
    )
    assert_rows_equal(
        result_df.filter("contaminated").select("doc_id", "item_id", "score"),
        [
            *((size, 1_000 * size, 70) for size in templates),
            *((-size, 1_001 * size - 1, 76) for size in templates),
        ],
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    rows = [(1, "some words to look for")]
    assert_rows_equal(
        detect_contamination(
            create_documents_df(spark, rows), create_df(spark, [], BENCHMARK)
        ),
        [(1, False, *[None] * 5)],
    )
    assert (
        detect_contamination(
            create_documents_df(spark, []), create_df(spark, rows, BENCHMARK)
        ).count()
        == 0
    )
