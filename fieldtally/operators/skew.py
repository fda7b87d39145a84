"""Key skew detection. These measurements only affect partitioning, never query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    desc,
    spark_partition_id,
    xxhash64,
)

from fieldtally.operators.joins import HOT_KEY_SAMPLE_FRACTION
from fieldtally.session import get_shuffle_partitions

# A key is skewed if its row count exceeds this fraction of the average rows per task.
SKEWED_TASK_SHARE = 0.25
# Approximate break-even rows per partial aggregate, which is about twice as wide as a row and shuffled up to twice.
ROWS_PER_PARTIAL_RESULT = 3


def is_skewed_key(df: DataFrame, key_col: str) -> Column:
    """Return a predicate for rows whose key is too frequent for a single task. Null is treated as a regular key.

    This takes one pass over the key column. Only a few keys per task can be skewed, which bounds the rows collected.
    """
    key_hash = xxhash64(key_col)
    max_skewed_keys = int(get_shuffle_partitions(df.sparkSession) / SKEWED_TASK_SHARE)
    sample_df = df.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    # The largest count in the rollup is the grand total. It is absent if the sample is empty.
    (_, sample_size), *top_counts = sample_df.rollup("key").count().orderBy(
        desc("count"), "key"
    ).take(max_skewed_keys + 1) or [(None, 0)]
    return key_hash.isin(
        [
            value
            for value, count in top_counts
            if count > max(1, sample_size / max_skewed_keys)
        ]
    )


def split_for_skewed_rollup(
    df: DataFrame, key_col: str, *detail_cols: str
) -> list[DataFrame]:
    """Split ``df`` for aggregation by ``key_col`` and ``detail_cols``, then by ``key_col`` and a subset of them.

    The returned DataFrames cover all rows and have disjoint keys, so aggregate each separately and union the results.

    Spark shuffles partial aggregates for both aggregations, which only helps if a task reads several rows per group.
    Otherwise the raw rows are repartitioned by ``key_col`` once for both, except for rows with skewed keys.
    Choosing a strategy takes one pass over the given columns.
    """
    partial_groups_df = df.select(
        xxhash64(spark_partition_id(), key_col, *detail_cols).alias("group")
    )
    row_count, group_count = partial_groups_df.agg(
        F.count("*"), approx_count_distinct("group")
    ).first()
    if row_count >= ROWS_PER_PARTIAL_RESULT * group_count:
        return [df]

    is_skewed = is_skewed_key(df, key_col)
    # Each task holds the results of both aggregations at once, so double the partitions to halve its keys.
    non_skewed_df = df.filter(~is_skewed).repartition(
        2 * get_shuffle_partitions(df.sparkSession), key_col
    )
    return [non_skewed_df, df.filter(is_skewed)]
