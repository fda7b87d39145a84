"""Exact distinct counts of integer keys, using bitmaps to reduce shuffle size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    grouping_id,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)


def aggregate_with_distinct_count(
    df: DataFrame,
    group_cols: Sequence[str],
    additive_aggs: Mapping[str, Column],
    key_col: str,
    output_col: str,
    groupings: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate by ``group_cols``, or by each set in ``groupings``, counting distinct non-null keys as ``output_col``.

    ``additive_aggs`` must be aggregates whose partial results can be summed, such as sums and counts.

    ``count_distinct`` shuffles one row per group and key, and a cube multiplies that. This function
    packs each range of 64 consecutive keys into one bitmap row, giving up to 64 times fewer rows
    for dense keys and no extra rows for sparse keys.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_col, 64).cast("int")
    )
    bitmaps = df.groupBy(*group_cols, shiftright(key_col, 6).alias("_word")).agg(
        bit_or(bit_mask).alias("_bits"),
        *(expr.alias(name) for name, expr in additive_aggs.items())
    )
    totals = [
        F.sum(name).cast(bitmaps.schema[name].dataType).alias(name)
        for name in additive_aggs
    ]
    distinct_count = zeroifnull(F.sum(bit_count("_bits"))).alias(output_col)
    if not groupings:
        return bitmaps.groupBy(*group_cols).agg(*totals, distinct_count)
    return (
        bitmaps.groupingSets(
            [[*grouping, "_word"] for grouping in groupings], *group_cols, "_word"
        )
        .agg(grouping_id().alias("_grouping"), bit_or("_bits").alias("_bits"), *totals)
        .groupBy(*group_cols, "_grouping")
        .agg(*totals, distinct_count)
        .drop("_grouping")
    )
