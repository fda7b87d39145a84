"""Global row numbering and lag without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from fieldtally.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in this many low bits, below the partition ID.
ROW_BITS = 33
ROWS_PER_BLOCK = 10_000


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by`` or else in the existing row order.

    The sorted rows are materialized with their index within their partition. Only the
    partition sizes are collected, to compute each partition's starting offset.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    return to_consecutive_ids(
        materialize(with_monotonic_id(ordered_df), "numbered"), output_col, start
    )


def with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_place", monotonically_increasing_id())


def to_consecutive_ids(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Make the IDs from :func:`with_monotonic_id` consecutive. ``df`` is read twice, so its IDs must be stable."""
    partition_id = shiftright("_place", ROW_BITS).cast("int")
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    row_index = col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return df.withColumn(output_col, lit(offsets)[partition_id] + row_index).drop(
        "_place"
    )


def with_previous_row(
    df: DataFrame, order_by: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the given order, or null for the first row.

    This replaces ``lag`` and scales to groups of any size. The sorted table is split into fixed-size
    blocks, and the last row of each block is replicated into the next.
    """
    position = col("_position")
    block_id = floor(position / rows_per_block)
    target_blocks = explode(sequence(block_id, floor((position + 1) / rows_per_block)))
    return (
        number_rows(df, "_position", order_by, start=0)
        .withColumn("_block", target_blocks)
        .withColumn(
            "previous",
            lag(struct(*df.columns)).over(
                Window.partitionBy("_block").orderBy(position)
            ),
        )
        .filter(col("_block") == block_id)
        .drop("_block", "_position")
    )
