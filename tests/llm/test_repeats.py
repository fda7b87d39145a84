import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import repeats
from fieldtally.llm.arrays import flatten_strings
from fieldtally.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.sampled_from([1, 2, 257]), max_size=70))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text, np.int16)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), max_size=14).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_equal_longest_match_at_other_positions(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex(*flatten_strings(pa.array(strings)))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_runs(draw):
    text = generate_text(draw, 300)
    single_runs, duplicated_runs = (
        RunLengthIndex(*flatten_strings(pa.array([text] * copies))).runs
        for copies in (1, 50)
    )
    assert duplicated_runs <= single_runs + 2


def assert_matches_reference(
    spark, rows: list[tuple], min_bytes: int, **options
) -> None:
    expected = plain.remove_repeated_spans([text for _, text in rows], min_bytes)
    assert_rows_equal(
        repeats.remove_duplicate_substrings(
            create_documents_df(spark, rows), min_bytes, **options
        ),
        ((doc_id, *result) for (doc_id, _), result in zip(rows, expected)),
    )


def test_removes_only_repeats_of_at_least_400_bytes(spark, draw):
    passage = generate_text(draw, 400)
    long_text = edge_case_rows()[5][1]
    texts = [
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "34"),
        f"{passage[1000:1450]}5{passage[1000:1450]}",
        long_text[65_300:66_100],
        "6" + "é" * 201 + "7",
        "y" * 400,
        *["z" * 250] * 4,
    ]
    assert_matches_reference(
        spark, [*edge_case_rows(), *enumerate(texts)], repeats.MIN_REPEAT_BYTES
    )


def test_skewed_anchors_are_retried_with_longer_anchors(
    spark, draw, cluster_like, tiny_batches, monkeypatch
):
    def generate_noise(length: int) -> str:
        return "".join(draw.choices("ab", k=length))

    def search_spy(segments, lengths, block_bytes):
        anchor_lengths.append(lengths[0])
        return original_search(segments, lengths, block_bytes)

    original_search = repeats._search
    anchor_lengths = []
    monkeypatch.setattr(repeats, "_search", search_spy)
    boilerplate = ["a shared line here.", "and one that is longer than that"]
    texts = [
        generate_noise(30) + draw.choice(boilerplate) + generate_noise(30)
        for _ in range(90)
    ]
    # A line one byte short of a window stays skewed at the intermediate anchor length if its adjacent bytes vary widely.
    texts += [letter + boilerplate[0] + letter for letter in ascii_letters]
    assert_matches_reference(
        spark,
        list(enumerate([*texts, generate_noise(3_000)])),
        min_bytes=20,
        block_bytes=320,
    )
    assert anchor_lengths == [4, 19, 20]


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0
    )
