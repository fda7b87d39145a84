"""Near-duplicate detection with SimHash and pigeonhole blocks (Manku, Jain and Das Sarma, WWW 2007).

Each fingerprint is split into ``k + 3`` blocks. Two fingerprints within Hamming distance ``k`` match on at least three
blocks, so an equi-join on each combination of three blocks finds candidate pairs, whose distance is then verified.

Fingerprints are deduplicated first. Buckets that are still oversized are not self-joined: their members differ only
in the free bits (those outside the join key), so they are split on those bits in the same way until all buckets are
small. No matching pair is missed, and the number of candidate pairs grows linearly with the number of fingerprints.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fieldtally.llm.arrays import flatten_lists, offsets_to_row_indices, slice_by_size
from fieldtally.llm.columns import (
    ROW_KEY_TYPE,
    ascii_lower,
    let,
    row_key,
    text_column,
    split_words,
)
from fieldtally.operators.components import connected_components
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import broadcast_if_small, lookup_join
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS_IN_KEY = 3
MAX_BUCKET_SIZE = 64

_ALL_BITS = -1
_HASHES_PER_SLICE = 1 << 17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Null, empty and blank texts have a fingerprint of zero, which is matched like any other. Rows with a null id
    are also matched; a component in which every id is null gets a null ``component_id``.
    """
    grouped = _assign_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "row_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with nulls ordered last.

    Ties are broken by the text hash, and then by the remaining columns.
    """
    representatives = (
        _assign_representatives(docs, shingle_words, max_distance)
        .filter("row_key = leader")
        .select("row_key")
        .distinct()
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    return (
        docs.select(row_key(docs), struct("*").alias("row"))
        .groupBy("row_key")
        .agg(min_by("row", tiebreaker).alias("row"))
        .join(representatives, "row_key", "left_semi")
        .select("row.*")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each ``row_key``'s ``fingerprint``: the bits set in over half of its ASCII-lowercased shingle hashes."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    hashed = docs.select(
        row_key(docs),
        let(split_words(ascii_lower(text_column(docs))), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        _compute_majority_bits, f"row_key {ROW_KEY_TYPE}, fingerprint bigint"
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits. Pairs may repeat."""
    # A bucket with only max_distance free bits cannot be split further, and has at most 2**max_distance members.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    bucket_keys = ["free_bits", "blocks"]
    pending = fingerprints.select(
        "fingerprint", lit(_ALL_BITS).cast("bigint").alias("free_bits")
    )
    masks, pairs = [_ALL_BITS], []
    while masks:
        members = _assign_buckets(pending, masks, max_distance)
        bucket_sizes = materialize(
            members.groupBy(*bucket_keys).count().filter("count > 1"), "bucket-sizes"
        )
        members = materialize(
            lookup_join(members, bucket_sizes, bucket_keys), "bucket-members"
        )
        small_buckets = members.filter(col("count") <= max_bucket_size)
        left, right = (
            small_buckets.select(*bucket_keys, col("fingerprint").alias(name))
            for name in "ab"
        )
        pairs.append(
            left.join(right, bucket_keys)
            .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
            .select("a", "b")
        )
        pending = (
            members.filter(col("count") > max_bucket_size)
            .select("fingerprint", "free_bits")
            .distinct()
        )
        # The possible masks depend only on max_distance, so this collect does not grow with the data.
        masks = [mask for (mask,) in pending.select("free_bits").distinct().collect()]
    return union_by_name(pairs)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``leader`` (its group's smallest row key, null ids last)."""
    rows = materialize(compute_fingerprints(docs, shingle_words), "simhash")
    nulls_last_key = struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first")),
        "fingerprints",
    )
    components = connected_components(
        find_hamming_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(
        fingerprints.join(components, "fingerprint"), "linked-fingerprints"
    )
    component_min_keys = members.groupBy("component").agg(F.min("first").alias("first"))
    representatives = union_by_name(
        [
            fingerprints,
            lookup_join(members.drop("first"), component_min_keys, ["component"]).drop(
                "component"
            ),
        ]
    )
    representatives = representatives.groupBy("fingerprint").agg(
        F.min("first").row_key.alias("leader")
    )
    return lookup_join(rows, materialize(representatives, "leaders"), ["fingerprint"])


def _assign_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Assign each fingerprint to one bucket per combination of free-bit blocks that are allowed to differ."""
    mask_pairs = [
        (mask, submask)
        for mask in masks
        for submask in _build_submasks(mask, max_distance)
    ]
    if len(masks) == 1:
        # A join on a constant key would be planned as a nested loop join.
        df = df.withColumn(
            "narrower",
            explode(array(*(lit(submask).cast("bigint") for _, submask in mask_pairs))),
        )
    else:
        mask_lookup = create_literal_df(
            df.sparkSession,
            mask_pairs,
            StructType.fromDDL("free_bits bigint, narrower bigint"),
        )
        df = df.join(broadcast_if_small(mask_lookup), "free_bits")
    return df.selectExpr(
        "fingerprint", "narrower AS free_bits", "fingerprint & ~narrower AS blocks"
    )


def _build_submasks(mask: int, max_distance: int) -> list[int]:
    """Split a signed 64-bit mask round-robin into blocks, and return every union of ``max_distance`` blocks."""
    bits = [1 << i if i < 63 else -(1 << i) for i in range(64) if mask >> i & 1]
    num_blocks = min(max_distance + BLOCKS_IN_KEY, len(bits))
    return [
        sum(blocks)
        for blocks in combinations(
            (sum(bits[n::num_blocks]) for n in range(num_blocks)), max_distance
        )
    ]


def _compute_majority_bits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the bitwise majority of each document's hashes, counting eight bits at a time with byte histograms."""
    for batch in batches:
        majority = np.zeros((len(batch), 8), np.uint8)
        for row_slice in slice_by_size(
            batch["hashes"].value_lengths().to_numpy() + 256, _HASHES_PER_SLICE
        ):
            hashes, offsets = flatten_lists(batch["hashes"][row_slice])
            bin_offsets = 256 * offsets_to_row_indices(offsets)
            hash_counts = np.diff(offsets)[:, None]
            for byte_index, byte_values in enumerate(
                hashes.view(np.uint8).reshape(-1, 8).T
            ):
                bit_counts = (
                    np.bincount(
                        bin_offsets + byte_values, minlength=256 * len(hash_counts)
                    ).reshape(-1, 256)
                    @ _BYTE_TO_BITS
                )
                majority[row_slice, byte_index] = np.packbits(
                    2 * bit_counts > hash_counts, bitorder="little"
                )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "fingerprint": majority.view(np.int64).ravel(),
            }
        )
