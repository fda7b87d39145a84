"""Exact edit-distance joins that avoid a cross join.

Strings within k edits of each other become equal after at most k characters are deleted from each, so
candidates come from an equi-join on deletion variants. A final ``levenshtein`` check verifies each pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    flatten,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    log,
    overlay,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from fieldtally.functions.logic import ColumnOrName, all_of
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.skew import is_skewed_key
from fieldtally.session import get_shuffle_partitions
from fieldtally.sources.scratch import materialize

# Strings are compared on one substring window of this many characters. Windows overlap by half.
WINDOW = 12
_WINDOW_STRIDE = WINDOW // 2
_CHUNK_LENGTH = 3
# Strings one edit apart share a prefix or a suffix. Blocking uses up to this many characters of each.
_AFFIX_LENGTH = 5


def find_one_edit_pairs(
    df: DataFrame, key_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return all pairs of rows that match on ``group_cols`` and whose strings are exactly one edit apart.

    Keys must be unique, and strings must be non-empty and distinct within a group. Each pair is returned
    as structs ``a`` and ``b``, smaller key first. The deletion position is part of the join key, so only
    true matches are joined and the cost scales with the result size rather than the group size.
    """
    entries_df = materialize(df, "entries")
    variants_df = materialize(
        _find_shared_deletion_variants(entries_df, key_col, text_col, group_cols),
        "shared-forms",
    )
    deletions_df = variants_df.filter("place > 0")
    originals_df = variants_df.filter("place = 0")
    substitutions_df = deletions_df.join(
        deletions_df.withColumnRenamed("one", "other"), ["form", "place"]
    ).filter("one < other")
    insertions_df = deletions_df.join(
        originals_df.select(col("one").alias("other"), "form"), "form"
    )
    pairs_df = (
        substitutions_df.select("one", "other")
        .union(insertions_df.select(least("one", "other"), greatest("one", "other")))
        .distinct()
    )
    candidates_df = materialize(
        entries_df.join(
            variants_df.select(col("one").alias(key_col)), key_col, "left_semi"
        ),
        "partners",
    )
    for id_col, struct_col in (("one", "a"), ("other", "b")):
        pairs_df = pairs_df.join(
            candidates_df.select(
                col(key_col).alias(id_col),
                struct(*entries_df.columns).alias(struct_col),
            ),
            id_col,
        )
    a, b = col("a"), col("b")
    same_group = all_of(a[name].eqNullSafe(b[name]) for name in group_cols)
    return pairs_df.filter(
        same_group & (levenshtein(a[text_col], b[text_col]) == 1)
    ).select("a", "b")


def match_within_two_edits(
    left_df: DataFrame, left_col: str, right_df: DataFrame, right_col: str
) -> DataFrame:
    """Join left and right rows whose strings are at most two edits apart, adding the distance as ``edits``.

    Strings must be distinct on each side, and the two sides must not share any column names.
    """
    pairs_df = find_two_edit_candidates(
        left_df.select(left_col).toDF("text"), right_df.select(right_col).toDF("text")
    ).distinct()
    return (
        pairs_df.join(left_df, col("one") == xxhash64(left_col))
        .join(right_df, col("other") == xxhash64(right_col))
        .select(
            *left_df.columns,
            *right_df.columns,
            levenshtein(left_col, right_col, 2).alias("edits"),
        )
        .filter(col("edits") >= 0)
    )


def find_two_edit_candidates(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return hashes (``one``, ``other``) of left and right ``text`` values that may be within two edits.

    There are no false negatives: at any position, the windows of matching strings become equal after up to two
    deletions from each. Each right string is therefore indexed by its rarest window only, which avoids common
    substrings such as legal suffixes. Left strings probe the positions indexed for right strings of similar length.
    """
    text, position = col("text"), col("place")
    chunks_df = union_by_name([left_df, right_df]).select(
        explode(_split_into_chunks(text)).alias("chunk")
    )
    chunk_counts_df = materialize(chunks_df.groupBy("chunk").count(), "chunk-counts")
    rarity = log((chunk_counts_df.agg(F.sum("count")).first()[0] or 1) / col("count"))

    def explode_windows(df: DataFrame, id_col: str, length_tolerance: int) -> DataFrame:
        positions = sequence(
            lit(1),
            greatest(length(text) + length_tolerance - _WINDOW_STRIDE, lit(1)),
            lit(_WINDOW_STRIDE),
        )
        exploded_df = _repartition_for_explode(df, "text").withColumn(
            "place", explode(positions)
        )
        window = substr(text, position, lit(WINDOW)).alias("window")
        return exploded_df.select(
            xxhash64(text).alias(id_col), length(text).alias("length"), position, window
        )

    right_windows_df = explode_windows(right_df, "other", length_tolerance=0)
    rarest_df = (
        lookup_join(
            right_windows_df.withColumn(
                "chunk", explode(_split_into_chunks(col("window")))
            ),
            chunk_counts_df,
            ["chunk"],
        )
        .groupBy(*right_windows_df.columns)
        .agg(F.sum(rarity).alias("rarity"))
        .groupBy("other", "length")
        .agg(F.max(struct("rarity", "place", "window")).alias("chosen"))
    )
    index_df = materialize(
        rarest_df.select("other", "length", "chosen.place", "chosen.window"),
        "rarest-windows",
    )
    lengths = explode(sequence(col("length") - 2, col("length") + 2)).alias("length")
    indexed_positions_df = index_df.select(position, lengths).distinct()
    probe_df = lookup_join(
        explode_windows(left_df, "one", length_tolerance=2),
        indexed_positions_df,
        ["place", "length"],
        "left_semi",
    )

    def explode_signatures(df: DataFrame, id_col: str) -> DataFrame:
        signature = explode(
            array_distinct(_deletion_signatures(col("window"), position))
        ).alias("signature")
        return _repartition_for_explode(df, id_col).select(
            id_col, col("length").alias(f"{id_col}_length"), signature
        )

    # Force a sort-merge join: the optimizer underestimates the size of an exploded table and might broadcast it.
    candidates_df = explode_signatures(probe_df, "one").join(
        explode_signatures(index_df, "other").hint("merge"), "signature"
    )
    return candidates_df.filter("abs(one_length - other_length) <= 2").select(
        "one", "other"
    )


def _find_shared_deletion_variants(
    df: DataFrame, key_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the hashed deletion variants (``form``) that each entry (``one``) may share with another entry.

    ``place`` is the position of the deleted character, or 0 for the original string. A string has one variant per
    character and almost none match, so strings are partitioned by block and their variants are generated and
    pruned locally. Skewed blocks are instead spread across all partitions and are not pruned.
    """
    blocks_df = _block_by_prefix_and_suffix(df, key_col, text_col, group_cols)
    position = col("place")
    is_skewed = is_skewed_key(blocks_df, "block")
    partition_key = when(is_skewed, xxhash64("text")).otherwise(col("block"))
    variant_hash = xxhash64(
        "block",
        when(position == 0, col("text")).otherwise(
            _delete_char_at(col("text"), position)
        ),
    )
    variant_window = Window.partitionBy("form", partition_key)
    has_multiple_entries = F.min("one").over(variant_window) < F.max("one").over(
        variant_window
    )
    has_original_and_deletion = (F.min(position).over(variant_window) == 0) & (
        F.max(position).over(variant_window) > 0
    )
    return (
        _repartition_for_explode(blocks_df, partition_key)
        .withColumn("place", explode(sequence(lit(0), length("text"))))
        # Prefix blocks cover edits after the prefix; suffix blocks cover edits within the prefix.
        .filter((position == 0) | ((position > col("width")) == col("by_beginning")))
        .withColumn("form", variant_hash)
        .withColumn("is_shared", has_multiple_entries | has_original_and_deletion)
        .filter(col("is_shared") | is_skewed)
        .select("one", "place", "form")
    )


def _block_by_prefix_and_suffix(
    df: DataFrame, key_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Assign each string a blocking key (``block``) for its prefix and one for its suffix, each of length ``width``.

    A single edit leaves one of the two intact. They must not overlap, so short strings use a smaller width.
    Each string is also blocked at the width of a string one character shorter, if that differs.
    """
    widths = (
        least(((length("text") - offset) / 2).cast("int"), lit(_AFFIX_LENGTH))
        for offset in (1, 0)
    )
    affix = when(col("by_beginning"), left("text", "width")).otherwise(
        right("text", "width")
    )
    return (
        df.select(
            col(key_col).alias("one"),
            col(text_col).alias("text"),
            struct(*group_cols).alias("group"),
        )
        .withColumn("width", explode(sequence(*widths)))
        .withColumn("by_beginning", explode(lit([True, False])))
        .select(
            "one",
            "text",
            "width",
            "by_beginning",
            xxhash64("group", "by_beginning", affix).alias("block"),
        )
    )


def _repartition_for_explode(df: DataFrame, partition_key: ColumnOrName) -> DataFrame:
    """Repartition so that a subsequent explode runs at full parallelism, even on a small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), partition_key)


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at ``position``. A position past the end leaves the string unchanged."""
    return overlay(text, lit(""), position, 1)


def _split_into_chunks(text: Column) -> Column:
    starts = sequence(lit(1), greatest(length(text), lit(1)), lit(_CHUNK_LENGTH))
    return transform(starts, lambda start: substr(text, start, lit(_CHUNK_LENGTH)))


def _deletion_signatures(window: Column, position: Column) -> Column:
    """Hash ``position`` with each variant of ``window`` that has up to two characters deleted."""

    def hash_variants(first_pos: Column) -> Column:
        second_positions = sequence(first_pos + 1, lit(WINDOW + 2))
        return transform(
            second_positions,
            lambda second_pos: xxhash64(
                position,
                _delete_char_at(_delete_char_at(window, second_pos), first_pos),
            ),
        )

    return flatten(transform(sequence(lit(1), lit(WINDOW + 1)), hash_variants))
