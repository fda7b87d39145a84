"""Compare distributed operators with brute force, lowering thresholds so small inputs use the large-data code paths."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise, product
from string import ascii_uppercase, digits

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    rank,
    spark_partition_id,
    when,
)

from fieldtally.operators import fuzzy
from fieldtally.operators.components import connected_components
from fieldtally.operators.distinct import aggregate_with_distinct_count
from fieldtally.operators.joins import broadcast_if_small, lookup_join
from fieldtally.operators.ordering import number_rows, with_previous_row
from fieldtally.operators.pagerank import bipartite_pagerank
from fieldtally.operators.ranking import (
    lower_median,
    rank_by_amount,
    top_by_amount,
    top_n_per_group,
)
from fieldtally.operators.skew import is_skewed_key, split_for_skewed_rollup
from fieldtally.session import settings
from tests import brute_force
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_results_equal,
    create_df,
    physical_plan,
    collect_rows,
)

LEGAL_FORM = "ORTHOPAEDIC IMPLANTS AND SURGICAL INSTRUMENTS MANUFACTURING, DISTRIBUTION AND HOLDING COMPANY, LIMITED"


@pytest.fixture(autouse=True)
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") % 1_000)
    return spark.range(0, 24_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup = spark.range(600).select(
        (col("id") % 500).alias("key"), col("id").alias("found")
    )
    assert_results_equal(
        lookup_join(lopsided, lookup, ["key"], how), lopsided.join(lookup, ["key"], how)
    )


def test_lookup_join_spreads_skewed_keys_across_partitions(spark, lopsided):
    joined = lookup_join(lopsided, spark.range(500).toDF("key"), ["key"], "left")
    partition_counts = dict(
        collect_rows(
            joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
        )
    )
    assert partition_counts[7] >= 4 and partition_counts[None] >= 4


def test_detects_skewed_keys(lopsided):
    is_skewed = is_skewed_key(lopsided, "key")
    assert set(collect_rows(lopsided.filter(is_skewed).select("key"))) == {
        (7,),
        (None,),
    }
    assert lopsided.filter(is_skewed.isNull()).isEmpty()


def test_rollup_split_repartitions_only_non_skewed_keys(lopsided):
    repartitioned, skewed = split_for_skewed_rollup(lopsided, "key", "id")
    assert_results_equal(repartitioned.union(skewed), lopsided)
    assert set(collect_rows(skewed.select("key"))) == {(7,), (None,)}
    assert "Exchange hashpartitioning(key" in physical_plan(
        repartitioned
    ) and "Exchange" not in physical_plan(skewed)


def test_rollup_split_skips_repartition_when_partial_aggregation_is_effective(spark):
    df = spark.range(0, 24_000, numPartitions=4).withColumn("key", col("id") % 500)
    assert split_for_skewed_rollup(df, "key") == [df]


def test_broadcasts_only_small_dimensions(spark):
    df = spark.range(10)
    assert "Broadcast" in physical_plan(
        df.join(broadcast_if_small(spark.range(50)), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(broadcast_if_small(spark.range(10**8)), "id")
    )


@pytest.mark.parametrize(("size", "is_small"), [(7, True), (20_000, False)])
def test_broadcast_measures_dimension_when_size_is_unknown(spark, size, is_small):
    dimension = spark.createDataFrame(zip(range(size)), "id long")
    assert (
        "Broadcast"
        in physical_plan(spark.range(10).join(broadcast_if_small(dimension), "id"))
    ) == is_small


def test_distinct_count_is_exact_for_every_grouping_set(spark):
    rng = random.Random(0)
    keys = [*range(-130, 130), 2**63 - 1, -(2**63), None]
    df = create_df(
        spark,
        [(rng.choice(["a", None]), rng.choice(keys)) for _ in range(900)],
        "team string, key long",
    )
    counts = aggregate_with_distinct_count(
        df, ["team"], {"rows": count("*")}, "key", "keys", groupings=[["team"], []]
    )
    assert_results_equal(
        counts,
        df.rollup("team").agg(
            count("*").alias("rows"), count_distinct("key").alias("keys")
        ),
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    numbered = number_rows(
        create_df(spark, zip(values), "value long"), "number", ["value"], start=2**40
    )
    assert sorted(collect_rows(numbered)) == [
        (value, number) for number, value in enumerate(sorted(values), 2**40)
    ]


def test_finds_previous_row_across_block_boundaries(spark):
    values = sorted(random.Random(0).sample(range(10_000), 100))
    lagged = with_previous_row(
        create_df(spark, zip(values[::-1]), "value long"), ["value"], rows_per_block=7
    )
    pairs = collect_rows(
        lagged.select(col("previous.value").alias("before"), "value").orderBy("value")
    )
    assert pairs == list(pairwise([None, *values]))


@pytest.fixture
def amounts():
    """Return (team, usd) rows covering many ties, nearly equal values, negatives, zero and a single-row group."""
    rng = random.Random(0)
    cents = [
        rng.choice(
            [500, rng.randrange(-300, 300), rng.randrange(10**13), 10**9 + n % 5]
        )
        for n in range(601)
    ]
    return [(rng.choice("ab"), Decimal(value) / 100) for value in cents] + [
        ("alone", Decimal(0))
    ]


def test_rank_counts_larger_amounts_within_group(spark, amounts):
    ranked = rank_by_amount(
        create_df(spark, amounts, "team string, usd decimal(24,2)"), "usd", ["team"]
    ).collect()
    assert len(ranked) == len(amounts)
    for row in ranked:
        group_amounts = [usd for team, usd in amounts if team == row.team]
        assert row.rank == 1 + sum(usd > row.usd for usd in group_amounts)
        assert (row.below, row.others) == (
            sum(usd < row.usd for usd in group_amounts),
            len(group_amounts) - 1,
        )
        assert row.overall_amount == sum(group_amounts)


def test_ranking_materializes_stats_per_bucket_not_per_amount(spark):
    totals = spark.range(20_000).select(
        (100 + col("id") / 100).cast("decimal(24,2)").alias("usd")
    )
    scratch_files = rank_by_amount(totals, "usd").inputFiles()
    assert spark.read.parquet(*scratch_files).count() < 21_000


def test_ranking_spreads_skewed_bucket_across_partitions(spark):
    cents = when(col("id") % 3 == 0, 10_000).otherwise(col("id") - col("id") % 2)
    totals = spark.range(0, 24_000, numPartitions=8).withColumn(
        "usd", (cents / 100).cast("decimal(24,2)")
    )
    ranked = rank_by_amount(totals, "usd")
    window_rank = rank().over(Window.orderBy(desc("usd"))).cast("long").alias("rank")
    assert_results_equal(ranked.select("id", "rank"), totals.select("id", window_rank))
    assert (
        len(
            {
                part_id
                for usd, part_id in collect_rows(
                    ranked.select("usd", spark_partition_id())
                )
                if usd == 100
            }
        )
        >= 4
    )


@pytest.mark.parametrize("fillers", [0, 400], ids=["crowded", "sparse"])
def test_ranking_drops_rows_with_nulls_but_counts_null_amounts_as_smaller(
    spark, fillers
):
    edge_cases = [
        ("a", Decimal(9)),
        ("a", Decimal(9)),
        ("a", Decimal(-1)),
        ("a", None),
        (None, Decimal(5)),
        ("b", None),
    ]
    df = create_df(
        spark,
        edge_cases + [("rest", Decimal(usd)) for usd in range(fillers)],
        "team string, usd decimal(24,2)",
    )
    ranked = rank_by_amount(df, "usd", ["team"]).select(
        "team", "usd", "rank", "below", "others", "overall_amount"
    )
    assert sorted(row for row in collect_rows(ranked) if row[0] != "rest") == [
        ("a", -1, 3, 1, 3, 17),
        ("a", 9, 1, 2, 3, 17),
        ("a", 9, 1, 2, 3, 17),
    ]


def test_median_returns_lower_middle_value(spark, amounts):
    amounts += [(None, Decimal(value)) for value in (1, 2, 3, 4)]
    groups = defaultdict(list)
    for team, usd in amounts:
        groups[team].append(usd)
    medians = lower_median(
        create_df(spark, amounts, "team string, usd decimal(14,2)"),
        "usd",
        ["team"],
        "median",
    )
    assert dict(collect_rows(medians)) == {
        team: sorted(values)[(len(values) - 1) // 2] for team, values in groups.items()
    }


def test_top_by_amount_includes_ties_at_cutoff(spark):
    totals = create_df(
        spark, zip(map(Decimal, [100, 300, 500, 300, 50])), "usd decimal(24,2)"
    )
    top_totals = top_by_amount(totals, "usd", 2).select(
        "rank", "usd", "below", "others", "cumulative_amount", "overall_amount"
    )
    assert sorted(collect_rows(top_totals)) == [
        (1, 500, 4, 4, 500, 1250),
        (2, 300, 2, 4, 1100, 1250),
        (2, 300, 2, 4, 1100, 1250),
    ]


def test_top_n_per_group_matches_filtered_full_ranking(spark, amounts):
    df = create_df(spark, amounts, "team string, usd decimal(24,2)")
    ranked = rank_by_amount(df, "usd", ["team"]).filter("rank <= 90")
    assert_results_equal(
        top_n_per_group(df, "usd", ["team"], 90), ranked.select("team", "usd", "rank")
    )


def test_finds_each_one_edit_pair_exactly_once(spark):
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé𠮷", repeat=length)
    ]
    rows = [
        (key, word, city)
        for key, (city, word) in enumerate(
            product("xy", random.Random(0).sample(words, 90))
        )
    ]
    pairs = fuzzy.find_one_edit_pairs(
        create_df(spark, rows, "key long, word string, city string"),
        "key",
        "word",
        ["city"],
    )
    assert sorted(collect_rows(pairs.select(col("a.key").alias("first"), "b.key"))) == [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[2] == b[2] and brute_force.edit_distance(a[1], b[1]) == 1
    ]


def one_edit_pairs(spark, rows):
    pairs = fuzzy.find_one_edit_pairs(
        create_df(spark, rows, "key long, word string, city string"),
        "key",
        "word",
        ["city"],
    )
    return pairs.select(col("a.word").alias("first"), "b.word")


def test_detects_edit_at_every_position_in_short_and_long_strings(spark):
    words = [ascii_uppercase[:length] for length in range(2, 15)]
    expected = [
        (word, word[:i] + char + word[i + 1 :])
        for word in words
        for i in range(len(word))
        for char in ("", "𠮷")
    ]
    rows = [
        (2 * city + side, pair[side], str(city))
        for city, pair in enumerate(expected)
        for side in (0, 1)
    ]
    assert sorted(collect_rows(one_edit_pairs(spark, rows))) == sorted(expected)


def test_unmatched_variants_are_not_shuffled(spark, written_plans):
    rng = random.Random(0)
    words = [
        "ANN LEE",
        "ANNE LEE",
        *("".join(rng.choices(ascii_uppercase, k=14)) for _ in range(40)),
    ]
    pairs = one_edit_pairs(spark, [(key, word, "x") for key, word in enumerate(words)])
    assert collect_rows(pairs) == [("ANN LEE", "ANNE LEE")]
    for plan in [*written_plans, physical_plan(pairs)]:
        assert not re.search(r"Exchange(.*\n)+.*Generate .*\[place#", plan)
    assert spark.read.parquet(*pairs.inputFiles()).count() < len(words)


def test_strings_with_common_prefix_are_paired_without_partition_skew(spark):
    numbers = set(random.Random(0).sample(range(100_000), 2_000))
    words = sorted(f"CLINIC {number:05}" for number in numbers)
    vocabulary = set(words)
    candidates = (
        (word, word[:i] + digit + word[i + 1 :])
        for word in words
        for i in range(7, 12)
        for digit in digits
    )
    pairs = one_edit_pairs(spark, [(key, word, "x") for key, word in enumerate(words)])
    assert sorted(collect_rows(pairs)) == sorted(
        (a, b) for a, b in candidates if a < b and b in vocabulary
    )
    variants_per_file = [
        spark.read.parquet(path).count()
        for path in pairs.inputFiles()
        if "shared-forms" in path
    ]
    assert max(variants_per_file) < sum(variants_per_file) / 4


def test_one_edit_pairs_with_nulls_empty_strings_and_duplicate_keys(spark):
    rows = [
        (1, "ann", None),
        (2, "anne", None),
        (3, None, None),
        (None, "an", None),
        (4, "", "x"),
        (5, "a", "x"),
        (6, "lee", "y"),
        (6, "leen", "y"),
        (7, "kim", "z"),
        (7, "kim", "z"),
        (8, "tim", "z"),
    ]
    assert sorted(collect_rows(one_edit_pairs(spark, rows))) == [
        ("", "a"),
        ("ann", "anne"),
        ("kim", "tim"),
        ("kim", "tim"),
        ("lee", "leen"),
        ("leen", "lee"),
    ]


def test_matches_strings_within_two_edits_across_lengths(spark):
    rng = random.Random(0)

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "𠮷"])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = (0, 1, 2, 3, 6, 7, 9, 12, 13, 19, 40, 130)
    vocabulary = {
        prefix + "".join(rng.choices("abc", k=length))
        for length in lengths
        for prefix in ("", "c" * 17)
    }
    queries = {
        apply_random_edits(word) for word in sorted(vocabulary) for _ in range(14)
    }
    matches = fuzzy.match_within_two_edits(
        create_df(spark, zip(queries), "typed string"),
        "typed",
        create_df(spark, zip(vocabulary), "known string"),
        "known",
    )
    candidates = [
        (query, word)
        for query, word in product(queries, vocabulary)
        if abs(len(query) - len(word)) <= 2
    ]
    distances = [
        (query, word, brute_force.edit_distance(query, word))
        for query, word in candidates
    ]
    assert sorted(collect_rows(matches)) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


@pytest.mark.parametrize("form", ["{} " + LEGAL_FORM, LEGAL_FORM + " {}"])
def test_long_common_prefix_or_suffix_yields_few_candidates(spark, form):
    rng = random.Random(0)
    left, right = (
        [form.format("".join(rng.choices(ascii_uppercase, k=9))) for _ in range(2_000)]
        for _ in range(2)
    )
    candidates = fuzzy.find_two_edit_candidates(
        *(create_df(spark, zip(names), "text string") for names in (left, right))
    )
    assert candidates.count() < 2_000


@pytest.mark.parametrize("edges_per_task", [150, 1_000_000])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_task):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(-2_000, 0), 700)))
    hub_edges = [(0, spoke) for spoke in range(1, 400)]
    random_edges = [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(150)
    ]
    edges = [*chain_edges, *hub_edges, *hub_edges, *random_edges, (5_000, 5_000)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, edges, "a long, b long"), edges_per_task)
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


@pytest.mark.parametrize("iterations", [1, 3, 8])
def test_pagerank_with_salted_hubs_matches_brute_force(spark, iterations):
    rng = random.Random(0)
    edges = [
        (f"s{rng.randrange(60)}", rng.choice(["hub", f"h{rng.randrange(15)}"]))
        for _ in range(120)
    ]
    edges += [("rover", f"h{number}") for number in range(20)]
    scores = bipartite_pagerank(
        create_df(spark, edges, "left string, right string"),
        iterations,
        links_per_lane=4,
    )
    expected = brute_force.pagerank(edges, iterations)
    assert dict(collect_rows(scores.select("left", "score"))) == pytest.approx(
        {left: expected[left] for left, _ in edges}
    )
