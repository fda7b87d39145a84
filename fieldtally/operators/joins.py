"""Joins that broadcast only tables known to be small, and salt hot keys otherwise."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fieldtally.session import get_shuffle_partitions

SMALL_DIMENSION_BYTES = 8 * 1024 * 1024
SMALL_DIMENSION_ROWS = 10_000
# The optimizer's size estimate exceeds this for DataFrames that are not backed by files.
UNKNOWN_SIZE_BYTES = 1 << 56
# A key is hot above this fraction of the rows. Sampling only affects partitioning, never the result.
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE_FRACTION = 0.01


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(dim_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a static dimension, such as companies or states, if it is small enough.

    If the optimizer has no estimate, the size is measured on a bounded number of rows.
    """
    size_bytes = estimate_size_bytes(dim_df)
    if size_bytes > UNKNOWN_SIZE_BYTES:
        row_bytes = octet_length(struct("*").cast("string"))
        row_count, measured_bytes = (
            dim_df.limit(SMALL_DIMENSION_ROWS).agg(count("*"), F.sum(row_bytes)).first()
        )
        size_bytes = (
            (measured_bytes or 0) if row_count < SMALL_DIMENSION_ROWS else size_bytes
        )
    return broadcast(dim_df) if size_bytes <= SMALL_DIMENSION_BYTES else dim_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    sample_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts a lookup table under the session's threshold. A larger one is shuffled, and hot keys
    are salted: their rows are spread across salt buckets and their lookup rows are replicated to each.
    AQE skew handling cannot be relied on for this, as it skips joins that follow an aggregation.

    Detecting hot keys takes an extra pass over the join keys. If ``df`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``sample_from``, or one with a precomputed ``count`` column
    as ``key_counts``. The salt reads every hashable column of ``df``, so prune unused columns first.
    """
    spark = df.sparkSession
    if (
        estimate_size_bytes(lookup_df)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return df.join(lookup_df, list(join_keys), how)

    key_hash = xxhash64(*join_keys)
    if key_counts is None:
        sample_df = (
            (df if sample_from is None else sample_from)
            .select(*join_keys)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        )
        key_counts = sample_df.withColumn("count", lit(1))
    hot_keys = _find_hot_keys(key_counts, key_hash)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)

    is_hot = key_hash.isin(hot_keys)
    num_buckets = get_shuffle_partitions(spark)
    # Hashing the partition ID spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), num_buckets).cast("int")
    salted_df = df.withColumn("_lane", when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).drop("_lane")


def _find_hot_keys(key_counts: DataFrame, key: Column) -> list[int]:
    """Return the hot values of ``key``. There are at most ``1 / HOT_KEY_SHARE``, which bounds the rows collected."""
    totals_df = (
        key_counts.select(key.alias("key"), "count")
        .rollup("key")
        .agg(F.sum("count").alias("rows"))
    )
    # The largest count in the rollup is the grand total.
    top_counts = totals_df.orderBy(desc("rows"), "key").take(int(1 / HOT_KEY_SHARE) + 1)
    return [
        value
        for value, row_count in top_counts[1:]
        if row_count > max(1, top_counts[0].rows * HOT_KEY_SHARE)
    ]
