"""Remove all long duplicate substrings from a corpus using run-length BWT indexes.

The corpus is too large to index in one task, so it is partitioned such that equal substrings are co-located:

1. The *anchor* of a ``min_bytes`` window is the minimum hash of its shorter substrings (winnowing), so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a duplicate, so only the other segments are extracted. They are
   deduplicated by anchor and 64-bit digest into *variants*, each with an occurrence count.
3. Variants are shuffled so that each anchor stays in one partition, then indexed in blocks. Windows with a matching
   statistic of at least ``min_bytes`` are marked as duplicates, and their spans are joined back to every occurrence.

Boilerplate can cause skew, where an anchor has more variants than fit in a block. Those variants are processed
recursively with longer anchors, up to the window length, at which point all windows of an anchor are identical.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from fieldtally.llm import arrays
from fieldtally.llm.columns import let, row_key
from fieldtally.llm.hashing import RangeHasher
from fieldtally.llm.run_length_index import RunLengthIndex
from fieldtally.operators.joins import lookup_join
from fieldtally.session import get_shuffle_partitions
from fieldtally.sources.scratch import materialize

MIN_REPEAT_BYTES = 400
BLOCK_BYTES = 1 << 20

# An anchor is considered skewed if fewer than this many anchors of its size would fit in a block.
_ANCHORS_PER_BLOCK = 4
_ROUTE_BYTES = 1 << 13
_MERGED_WINDOW_LENGTHS = 3
_WINDOWS_PER_STEP = 1 << 16
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_SCHEMA = "copies bigint, start bigint, end bigint, anchor bigint, digest bigint, twice boolean"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is part of a ``min_bytes`` substring that also starts at another position in any row,
    including the same row. All occurrences are removed, so duplicate rows lose their entire text. Nothing is removed
    from null texts or texts shorter than ``min_bytes``. Spans are end-exclusive and may split a multi-byte character.
    """
    if not 0 < 4 * min_bytes <= block_bytes <= BLOCK_BYTES:
        raise ValueError(
            f"block_bytes must lie between four times min_bytes and {BLOCK_BYTES}"
        )
    texts = docs.select(
        row_key(docs).alias("piece"),
        coalesce(docs["text"], lit("")).cast("binary").alias("text"),
    )
    anchor_lengths = sorted(
        {max(min_bytes // 5, 1), max(min_bytes * 19 // 20, 1), min_bytes}
    )
    spans = _search(
        texts.withColumn("copies", lit(1).cast("bigint")), anchor_lengths, block_bytes
    )
    return (
        lookup_join(texts, materialize(spans, "repeated-spans"), ["piece"], "left")
        .select("piece.doc_id", "text", coalesce("spans", array()).alias("spans"))
        .mapInArrow(
            _remove_spans,
            f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
        )
    )


def _search(
    pieces: DataFrame, anchor_lengths: list[int], block_bytes: int
) -> DataFrame:
    """Find the maximal duplicate ``spans`` in the ``text`` of each ``piece``, which occurs ``copies`` times.

    The last element of ``anchor_lengths`` is the window length.
    """
    anchor_bytes, *remaining_lengths = anchor_lengths
    min_bytes = anchor_lengths[-1]
    split_segments = partial(
        _split_into_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    segments = materialize(
        pieces.mapInArrow(
            split_segments, f"piece {dict(pieces.dtypes)['piece']}, {_SEGMENT_SCHEMA}"
        ),
        "segments",
    )
    duplicate_anchors = (
        segments.groupBy("anchor")
        .agg(expr("sum(copies) > 1 OR any(twice) AS shared"))
        .filter("shared")
    )
    segments = lookup_join(
        segments.drop("twice"),
        materialize(duplicate_anchors, "anchors"),
        ["anchor"],
        "left_semi",
    )
    segments = materialize(segments, "candidates")

    variants = _deduplicate_and_route_segments(
        segments, block_bytes // _ANCHORS_PER_BLOCK if remaining_lengths else math.inf
    )
    variants = materialize(_with_text(variants, pieces), "variant-texts")
    find_spans = partial(
        _find_duplicate_spans, min_bytes=min_bytes, block_bytes=block_bytes
    )
    duplicate_spans = (
        variants.filter("route IS NOT NULL")
        .repartition(get_shuffle_partitions(pieces.sparkSession), "route")
        .sortWithinPartitions("route", "anchor")
        .mapInArrow(
            find_spans,
            "anchor bigint, digest bigint, mark_start bigint, mark_end bigint",
        )
    )
    skewed_variants = variants.filter("route IS NULL").select(
        struct("anchor", "digest").alias("piece"), "text", "copies"
    )
    if not skewed_variants.isEmpty():
        duplicate_spans = duplicate_spans.union(
            _search(skewed_variants, remaining_lengths, block_bytes).select(
                "piece.*", inline("spans")
            )
        )
    matched_segments = lookup_join(
        segments, materialize(duplicate_spans, "marks"), ["anchor", "digest"]
    )
    span = expr("struct(start + mark_start AS start, start + mark_end AS end)")
    return matched_segments.groupBy("piece").agg(
        let(sort_array(collect_set(span)), _merge_spans).alias("spans")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent sorted spans. They come from different windows, so their ends are also sorted."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _deduplicate_and_route_segments(
    segments: DataFrame, skew_threshold_bytes: float
) -> DataFrame:
    """Keep the first occurrence of each segment, with its total ``copies`` and its anchor's ``route``.

    ``route`` is the partition key, and is null for skewed anchors. Anchors that first occur near each other get the
    same key, so overlapping segments tend to end up in the same block.
    """
    first_occurrence = F.min(struct("piece", "start", "end")).alias("first")
    variants = materialize(
        segments.groupBy("anchor", "digest").agg(
            first_occurrence, F.sum("copies").alias("copies")
        ),
        "variants",
    )
    location_hash = xxhash64("first.piece", floor(col("first.start") / _ROUTE_BYTES))
    partition_key = when(
        F.sum(col("first.end") - col("first.start")) <= skew_threshold_bytes,
        F.min(location_hash),
    )
    routes = materialize(
        variants.groupBy("anchor").agg(partition_key.alias("route")), "routes"
    )
    return lookup_join(variants, routes, ["anchor"]).select(
        "first.*", "anchor", "digest", "copies", "route"
    )


def _with_text(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each segment's ``text`` and its piece's hash (``origin``), joining once per piece instead of per segment."""
    segment_struct = struct(*segments.drop("piece").columns)
    segments_by_piece = segments.groupBy("piece").agg(
        sort_array(collect_list(segment_struct)).alias("wanted")
    )

    def add_text_field(segment: Column) -> Column:
        return segment.withField(
            "text", substr("text", segment.start + 1, segment.end - segment.start)
        )

    texts = (
        pieces.select("piece", "text")
        .dropDuplicates(["piece"])
        .join(segments_by_piece, "piece")
    )
    return texts.select(
        xxhash64("piece").alias("origin"), inline(transform("wanted", add_text_field))
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher(_WINDOWS_PER_STEP + min_bytes)
    for batch in arrays.split_batches(batches):
        parts = []
        for row, text in enumerate(batch["text"].to_pylist()):
            for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_STEP):
                chunk = text[offset : offset + _WINDOWS_PER_STEP + min_bytes - 1]
                starts, ends, anchors, has_repeated_anchor = _winnow(
                    chunk, min_bytes, anchor_bytes, hasher
                )
                digests = [
                    xxh3_64_intdigest(chunk[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                parts.append(
                    (
                        [row] * len(starts),
                        offset + starts,
                        offset + ends,
                        anchors,
                        np.uint64(digests),
                        has_repeated_anchor,
                    )
                )
        if parts:
            rows, starts, ends, anchors, digests, has_repeated_anchor = map(
                np.concatenate, zip(*parts)
            )
            yield pa.record_batch(
                {
                    "piece": batch["piece"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "start": starts,
                    "end": ends,
                    "anchor": anchors.view(np.int64),
                    "digest": digests.view(np.int64),
                    "twice": has_repeated_anchor,
                }
            )


def _winnow(
    text: bytes, min_bytes: int, anchor_bytes: int, hasher: RangeHasher
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, end and anchor, and whether the anchor recurs in it (a possible self-match)."""
    num_hashes = len(text) - anchor_bytes + 1
    hashes = hasher.hash(
        np.frombuffer(text, np.uint8), slice(num_hashes), slice(anchor_bytes, None)
    )
    hashes_per_window = min_bytes - anchor_bytes + 1
    anchors, width = hashes, 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    bounds = arrays.find_run_offsets(anchors)
    # Periodic text can have the same anchor indefinitely, so split long runs to cap segments at two window lengths.
    for run in np.flatnonzero(bounds[1:] - bounds[:-1] > min_bytes)[::-1]:
        bounds = np.insert(
            bounds,
            run + 1,
            np.arange(bounds[run] + min_bytes, bounds[run + 1], min_bytes),
        )
    starts = bounds[:-1]
    is_repeated_anchor = hashes[hashes_per_window - 1 :] == anchors
    is_repeated_anchor[starts] = False
    return (
        starts,
        bounds[1:] + (min_bytes - 1),
        anchors[starts],
        np.logical_or.reduceat(is_repeated_anchor, starts),
    )


def _regroup_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch segments, already grouped by anchor, into blocks of about ``block_bytes`` without splitting a group."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = arrays.find_run_offsets(rows["anchor"].to_numpy())
        sizes = np.diff(arrays.flatten_strings(rows["text"])[1][bounds])
        blocks = [
            rows[bounds[part.start] : bounds[part.stop]]
            for part in arrays.slice_by_size(sizes, block_bytes)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of each segment that are covered by duplicate windows."""
    for unsorted_block in _regroup_into_blocks(batches, block_bytes):
        block = unsorted_block.sort_by(
            [("origin", "ascending"), ("start", "ascending")]
        )
        window_counts = (
            block["end"].to_numpy() - block["start"].to_numpy() - (min_bytes - 1)
        )
        data, offsets, segment_starts = _merge_adjacent_segments(block, min_bytes)
        is_duplicate = (
            RunLengthIndex(data, offsets).matching_statistics()[
                arrays.concatenate_ranges(segment_starts, window_counts)
            ]
            >= min_bytes
        )
        # If a segment has multiple copies, all of its windows are duplicates.
        is_duplicate |= np.repeat(block["copies"].to_numpy() > 1, window_counts)
        # Insert a False sentinel after each segment so that runs cannot cross segment boundaries.
        starts, ends = arrays.find_true_runs(
            np.insert(is_duplicate, np.cumsum(window_counts), False)
        )
        window_offsets = arrays.lengths_to_offsets(window_counts + 1)
        segment_indices = np.searchsorted(window_offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "anchor": block["anchor"].take(segment_indices),
                "digest": block["digest"].take(segment_indices),
                "mark_start": starts - window_offsets[segment_indices],
                "mark_end": ends - window_offsets[segment_indices] + (min_bytes - 1),
            }
        )


def _merge_adjacent_segments(
    block: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the strings to index, and each segment's start position in those bytes.

    Small groups of consecutive segments from the same piece are merged so that their overlaps are indexed only once.
    """
    data, offsets = arrays.flatten_strings(block["text"])
    origin, start, end = (block[name].to_numpy() for name in ("origin", "start", "end"))
    overlap = min_bytes - 1
    merge_group = start // (_MERGED_WINDOW_LENGTHS * min_bytes)
    merges_with_next = (
        (origin[1:] == origin[:-1])
        & (start[1:] + overlap == end[:-1])
        & (merge_group[1:] == merge_group[:-1])
    )
    lengths = end - start - overlap * np.append(merges_with_next, False)
    segment_offsets = arrays.lengths_to_offsets(lengths)
    return (
        data[arrays.concatenate_ranges(offsets[:-1], lengths)],
        segment_offsets[np.r_[True, ~merges_with_next, True]],
        segment_offsets[:-1],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_strings(batch["text"])
        span_offsets = arrays.lengths_to_offsets(
            batch["spans"].value_lengths().to_numpy()
        )
        starts, ends = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        remaining_bytes = np.delete(
            data,
            arrays.concatenate_ranges(
                offsets[arrays.offsets_to_row_indices(span_offsets)] + starts,
                ends - starts,
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "kept": arrays.to_binary_array(
                    remaining_bytes,
                    offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
