import re
from itertools import combinations

import pytest

from fieldtally.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, physical_plan, collect_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprints_and_groups_match_reference_implementation(
    spark, draw, tiny_batches
):
    words = generate_text(draw, 1_500).split()
    suffixes = [" ".join(words[6 * step :]) for step in range(30)]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*suffixes, "Two Words", "two\twords", "É b c", "é b c", "a b c a b c"]
        ),
    ]
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in rows]
    component_ids = plain.min_component_ids(fingerprints)
    assert_rows_equal(
        group_near_duplicates(create_documents_df(spark, rows)),
        (
            (doc_id, signed(bits), component_id)
            for (doc_id, bits), component_id in zip(fingerprints, component_ids)
        ),
    )
    fingerprint_by_id = dict(fingerprints)
    assert any(
        (bits ^ fingerprint_by_id[component_id]).bit_count() > 2
        for (_, bits), component_id in zip(fingerprints[13:], component_ids[13:])
    )


@pytest.mark.parametrize(
    ("max_distance", "largest_bucket"), [(0, 64), (1, 3), (2, 4), (3, 64)]
)
def test_oversized_buckets_are_split_without_losing_pairs(
    spark, draw, max_distance, largest_bucket
):
    base_fingerprint = draw.getrandbits(64)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(5)))
        for _ in range(200)
    }
    fingerprints |= {draw.getrandbits(64) for _ in range(50)} | {
        pattern << 58 for pattern in range(64)
    }
    pairs_df = find_hamming_pairs(
        create_df(spark, zip(map(signed, fingerprints)), "fingerprint long"),
        max_distance,
        largest_bucket,
    )
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    assert set(collect_rows(pairs_df)) == {
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark, draw, cluster_like):
    long_text = generate_text(draw, 3_000)
    other_text = generate_text(draw, 50)
    null_id_text = generate_text(draw, 50)
    expected_rows = [
        (3, long_text + " more", "de", "a"),
        (3, other_text, "en", "a"),
        (None, null_id_text, "en", "a"),
        (8, None, "en", "a"),
    ]
    duplicate_rows = [
        (3, long_text + " more", "en", "a"),
        expected_rows[0],
        (5, long_text),
        (None, long_text),
        (None, null_id_text),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    # Expect two shuffles on row_key alone: one for the documents and one for the keys to keep.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^#]*row_key#[^#]*\n",
                physical_plan(deduplicated_df),
            )
        )
        == 2
    )
    assert_rows_equal(
        deduplicated_df, collect_rows(create_documents_df(spark, expected_rows))
    )


def test_empty_input_returns_no_groups_and_uses_only_equi_joins(spark, written_plans):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
    assert not any(
        re.search("CartesianProduct|NestedLoopJoin", plan) for plan in written_plans
    )
