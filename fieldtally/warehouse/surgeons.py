"""The surgeon dimension. The grain is one row per six-attribute natural key, not one row per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.text import fold, has_text
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.ordering import number_rows
from fieldtally.tables import DIM_SURGEON, SURGEON_ATTRIBUTES

# The normalized attribute columns. Rows that match on all of them are treated as the same surgeon.
NATURAL_KEY_COLUMNS = [f"folded_{name}" for name in SURGEON_ATTRIBUTES]
FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def with_natural_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict(zip(NATURAL_KEY_COLUMNS, map(fold, SURGEON_ATTRIBUTES)))
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the natural key so joins avoid shuffling and comparing six string columns."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    hash_inputs = [*NATURAL_KEY_COLUMNS, *map(isnull, NATURAL_KEY_COLUMNS)]
    return df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}
    )


def build_fingerprint_lookup(surgeons: DataFrame) -> DataFrame:
    """Map each fingerprint to one ``surgeon_key``, using the lowest when a natural key is duplicated.

    A hash collision between different natural keys fails the job instead of misattributing payments.
    """
    unique_surgeons = (
        with_natural_key(surgeons)
        .groupBy(*NATURAL_KEY_COLUMNS)
        .agg(F.min("surgeon_key").alias("surgeon_key"))
    )
    collision_error = raise_error("Two surgeon descriptions share a fingerprint")
    surgeon_key = when(count("*") == 1, F.min("surgeon_key")).otherwise(collision_error)
    return (
        with_fingerprint(unique_surgeons)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(surgeon_key.alias("surgeon_key"))
    )


def spellings(payments: DataFrame) -> DataFrame:
    """Return each distinct variant of the raw surgeon attributes with its natural key and payment ``count``."""
    return with_natural_key(payments.groupBy(*SURGEON_ATTRIBUTES).count())


def get_staged_surgeon_variants(staged: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the staged surgeon variants that have a name and a known state."""
    states = broadcast_if_small(geography.select(fold("state").alias("folded_state")))
    return spellings(staged.filter(has_text("surgeon_name"))).join(
        states, "folded_state", "left_semi"
    )


def deduplicate_and_sort_surgeons(variants: DataFrame) -> DataFrame:
    """Return one row per natural key, in key order, with its lowest-sorting variant and total payment ``count``.

    Range partitioning lets a single shuffle serve both the grouping and the global sort.
    """
    return (
        variants.repartitionByRange(*NATURAL_KEY_COLUMNS)
        .groupBy(*NATURAL_KEY_COLUMNS)
        .agg(
            F.min(struct(*SURGEON_ATTRIBUTES)).alias("spelling"),
            F.sum("count").alias("count"),
        )
        .sortWithinPartitions(*NATURAL_KEY_COLUMNS)
        .select("spelling.*", "count")
    )


def assign_keys(variants: DataFrame, after: int = 0) -> DataFrame:
    """Build one dimension row per natural key, with consecutive surrogate keys in natural key order."""
    return number_rows(
        deduplicate_and_sort_surgeons(variants), "surgeon_key", start=after + 1
    ).select(*DIM_SURGEON.columns)


def build_dim_surgeon(staged: DataFrame, geography: DataFrame) -> DataFrame:
    return assign_keys(get_staged_surgeon_variants(staged, geography))
