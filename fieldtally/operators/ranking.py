"""Exact ranks and medians of dollar amounts in groups of any size.

A ``rank`` window sorts a whole group in one task. These operators split each group into narrow amount buckets
and take a running sum of bucket sizes. Heavily tied rows are counted per distinct amount, so ties add no cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    floor,
    log1p,
    rank,
    row_number,
    signum,
    struct,
)

from fieldtally.functions.logic import ColumnOrName
from fieldtally.functions.money import sum_amount
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.skew import SKEWED_TASK_SHARE
from fieldtally.session import get_shuffle_partitions
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.scratch import materialize
from fieldtally.tables import LONG, TOTAL, build_schema

# Amounts are bucketed on a log scale. Each bucket is 0.4% wide, so about 9,000 cover up to a trillion dollars.
BUCKETS_PER_LOG_UNIT = 256


def compute_amount_distribution(
    df: DataFrame, amount_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct amount, counting the rows ``above``, ``tied`` at and ``below`` it.

    ``overall_amount`` is the group's total amount.
    """
    amount_counts_df = (
        df.groupBy(*group_cols, amount_col)
        .agg(count("*").alias("tied"))
        .withColumn(
            "_band", struct(*group_cols, _amount_bucket(amount_col).alias("_number"))
        )
    )

    buckets_df = (
        amount_counts_df.groupBy("_band")
        .agg(
            F.sum("tied").alias("size"),
            sum_amount(col(amount_col) * col("tied")).alias("band_amount"),
        )
        .select(
            "_band",
            *_bucket_rank_columns(
                [col("_band")[name] for name in group_cols], "_band._number"
            ),
        )
    )

    running_window = (
        Window.partitionBy("_band")
        .orderBy(desc(amount_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    at_or_above = col("above_band") + col("in_band")
    return (
        amount_counts_df.withColumn("in_band", F.sum("tied").over(running_window))
        .join(buckets_df, "_band")
        .select(
            *group_cols,
            amount_col,
            (at_or_above - col("tied")).alias("above"),
            "tied",
            (col("group_size") - at_or_above).alias("below"),
            "overall_amount",
        )
    )


def rank_by_amount(
    df: DataFrame, amount_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each group by descending amount. Amounts and group keys must not be null.

    Adds ``rank`` (ties share a rank and leave a gap), ``below`` (number of rows with a smaller amount),
    ``others`` (number of other rows in the group) and ``overall_amount`` (the group total).

    Each row is shuffled once, and each bucket is ranked within one partition. Rows in a skewed bucket,
    such as one containing a standard fee, stay distributed and get their rank from a lookup join on amount.
    """
    bucket_id = _amount_bucket(amount_col)
    bucket_keys = ["_band_number", *group_cols]
    bucketed_df = materialize(df, "ranked").withColumn("_band_number", bucket_id)
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        count("*").alias("size"), sum_amount(amount_col).alias("band_amount")
    )
    buckets_df = materialize(
        totals_df.select(
            *bucket_keys, "size", *_bucket_rank_columns(group_cols, "_band_number")
        ),
        "bands",
    )

    # Safe to broadcast: at any input size, fewer than 1 / SKEWED_TASK_SHARE buckets per task can be skewed.
    rows_per_task = (
        buckets_df.agg(F.sum("size")).first()[0] or 0
    ) / get_shuffle_partitions(df.sparkSession)
    skewed_buckets_df = broadcast(
        buckets_df.filter(col("size") > rows_per_task * SKEWED_TASK_SHARE)
    )
    non_skewed_df, skewed_df = (
        bucketed_df.join(skewed_buckets_df, bucket_keys, how)
        for how in ("left_anti", "left_semi")
    )

    # Recomputing the bucket ID is cheaper than shuffling it.
    repartitioned_df = non_skewed_df.repartition(bucket_id, *group_cols).withColumn(
        "_band_number", bucket_id
    )
    rank_window = Window.partitionBy(*bucket_keys).orderBy(desc(amount_col))
    above = rank().over(rank_window) - 1
    local_ranks_df = repartitioned_df.withColumns(
        {"above": above, "tied": count("*").over(rank_window) - above}
    )
    # The rows are already sorted by bucket, so broadcasting all buckets would save nothing over a sort-merge join.
    ranked_df = _apply_bucket_offsets(
        local_ranks_df, buckets_df.hint("merge"), bucket_keys
    ).select(*df.columns, *_rank_columns())

    distribution_df = _apply_bucket_offsets(
        compute_amount_distribution(skewed_df, amount_col, bucket_keys).drop(
            "overall_amount"
        ),
        skewed_buckets_df,
        bucket_keys,
    )
    rank_lookup_df = materialize(
        distribution_df.select(*group_cols, amount_col, *_rank_columns()), "standings"
    )
    return union_by_name(
        [
            lookup_join(
                skewed_df.select(*df.columns), rank_lookup_df, [*group_cols, amount_col]
            ),
            ranked_df,
        ]
    )


def top_by_amount(df: DataFrame, amount_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by amount, including ties. Amounts must not be null.

    Adds the columns of :func:`rank_by_amount` and ``cumulative_amount``, the sum over all rows with an equal
    or larger amount. Only the ``n`` largest distinct amounts are collected and broadcast, never their rows.
    """
    materialized_df = materialize(df, "ranked")
    # The rollup's grand total has a null amount and sorts first. It is absent if the input is empty.
    rollup_df = (
        materialized_df.rollup(col(amount_col).alias("level"))
        .agg(count("*"), sum_amount(amount_col))
        .orderBy(desc_nulls_first("level"))
    )
    (_, total_count, total_amount), *top_amounts = rollup_df.take(n + 1) or [
        (None, 0, None)
    ]

    rank_rows, above, cumulative_amount = [], 0, 0
    for amount, tied, subtotal in top_amounts:
        cumulative_amount += subtotal
        if above < n:
            rank_rows.append(
                (
                    amount,
                    above,
                    tied,
                    total_count - above - tied,
                    total_amount,
                    cumulative_amount,
                )
            )
        above += tied
    schema = build_schema(
        level=TOTAL,
        above=LONG,
        tied=LONG,
        below=LONG,
        overall_amount=TOTAL,
        cumulative_amount=TOTAL,
    )
    top_amounts_df = create_literal_df(
        df.sparkSession, rank_rows, schema
    ).withColumnRenamed("level", amount_col)
    return materialized_df.join(
        broadcast(
            top_amounts_df.select(amount_col, *_rank_columns(), "cumulative_amount")
        ),
        amount_col,
    )


def top_n_per_group(
    df: DataFrame, amount_col: str, group_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the rows whose ``rank`` within their group is at most ``n``. Amounts and group keys must not be null.

    Each task emits only its ``n`` largest distinct amounts per group, and the rows are joined to those alone.
    """
    materialized_df = materialize(df, "ranked")
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(amount_col))
    top_amounts_df = (
        materialized_df.groupBy(*group_cols, amount_col)
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select(
            *group_cols,
            amount_col,
            (F.sum("count").over(rank_window) - col("count") + 1).alias("rank"),
        )
        .filter(col("rank") <= n)
    )
    return lookup_join(
        materialized_df,
        materialize(top_amounts_df, "leading-amounts"),
        [*group_cols, amount_col],
    )


def lower_median(
    df: DataFrame, amount_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, using the lower middle value for even counts."""
    above = col("above")
    tied = col("tied")
    below = col("below")
    is_median = (below < tied + above) & (above <= tied + below)
    return (
        compute_amount_distribution(df, amount_col, group_cols)
        .filter(is_median)
        .select(*group_cols, col(amount_col).alias(output_col))
    )


def _amount_bucket(amount_col: str) -> Column:
    return floor(
        signum(amount_col) * log1p(F.abs(amount_col) * 100) * BUCKETS_PER_LOG_UNIT
    )


def _bucket_rank_columns(
    group_cols: Sequence[ColumnOrName], bucket_col: str
) -> list[Column]:
    """Build columns for each bucket's rank offset and its group's totals from ``size`` and ``band_amount``."""
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(desc(bucket_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return [
        (F.sum("size").over(running_window) - col("size")).alias("above_band"),
        F.sum("size").over(group_window).alias("group_size"),
        F.sum("band_amount").over(group_window).alias("overall_amount"),
    ]


def _apply_bucket_offsets(
    local_ranks_df: DataFrame, buckets_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Convert per-bucket ``above`` and ``tied`` counts to group-wide ``above`` and ``below`` counts."""
    return (
        local_ranks_df.join(buckets_df.drop("size"), join_keys)
        .withColumn("above", col("above_band") + col("above"))
        .withColumn("below", col("group_size") - col("above") - col("tied"))
    )


def _rank_columns() -> list[Column]:
    above = col("above")
    tied = col("tied")
    below = col("below")
    return [
        (above + 1).alias("rank"),
        below,
        (above + tied + below - 1).alias("others"),
        col("overall_amount"),
    ]
