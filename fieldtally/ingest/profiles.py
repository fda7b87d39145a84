"""Lightweight profiling of incoming data using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    format_string,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.sketches import distinct_sketch
from fieldtally.functions.text import is_npi
from fieldtally.tables import DISCLOSURE_TEXT_COLUMNS

# With this many counters, the frequent-items sketch error is below 0.025% of the row count.
MAX_COUNTERS = 10_000
# Pre-merge per-task sketches in this many salt buckets so that no single task receives them all.
MERGE_SALT_BUCKETS = 256


def profile_columns(
    published_df: DataFrame,
    by: str = "program_year",
    columns: Sequence[str] = DISCLOSURE_TEXT_COLUMNS,
) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count of each text column, grouped by ``by``."""

    def build_column_profile(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(f"{name}_length")).alias("null_rows"),
            F.max(f"{name}_length").alias("max_length"),
            hll_sketch_estimate(distinct_sketch(f"{name}_hash")).alias(
                "approx_distinct"
            ),
        )

    profiled_cols = [name for name in columns if name != by]
    # Hash first: the sketch is faster on numbers and would ignore empty strings, which count as values here.
    hash_cols = (
        when(isnotnull(name), xxhash64(name)).alias(f"{name}_hash")
        for name in profiled_cols
    )
    hashed_df = published_df.select(
        by,
        *hash_cols,
        *(length(name).alias(f"{name}_length") for name in profiled_cols),
    )
    return (
        hashed_df.groupBy(by)
        .agg(array(*map(build_column_profile, profiled_cols)).alias("columns"))
        .select(by, inline("columns"))
    )


def find_frequent_recipients(
    disclosures_df: DataFrame, least_share: float = 0.0015
) -> DataFrame:
    """Return NPIs with an estimated share of at least ``least_share`` of valid-NPI rows, with approximate counts."""
    if not 1 / MAX_COUNTERS <= least_share <= 1:
        raise ValueError(f"least_share must lie between {1 / MAX_COUNTERS} and 1")
    max_counters = lit(MAX_COUNTERS)
    partial_sketches_df = (
        disclosures_df.filter(is_npi("physician_npi"))
        .select(
            col("physician_npi").cast("long").alias("npi"),
            (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            call_function("approx_top_k_accumulate", "npi", max_counters).alias(
                "sketch"
            ),
            count("*").alias("records"),
        )
    )
    merged_sketch_df = partial_sketches_df.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_counters).alias("sketch"),
        F.sum("records").alias("total_records"),
    )
    top_k_items = call_function(
        "approx_top_k_estimate", "sketch", lit(int(1 / least_share))
    )
    return (
        merged_sketch_df.select(inline(top_k_items), "total_records")
        .filter(col("count") >= col("total_records") * least_share)
        .select(
            format_string("%010d", "item").alias("npi"),
            col("count").alias("approx_records"),
            "total_records",
        )
    )
