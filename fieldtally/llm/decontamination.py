"""Detect exact and edited copies of benchmark items in training text using seed matching and local alignment.

1. Split items into overlapping *chunks* of bounded length (keyed by the ``piece`` column) and deduplicate them.
2. Select each chunk's rare word trigrams as its *seeds*. Rarity is estimated from corpus unigram counts, because
   the trigram's own count would be highest for exactly the items that have leaked most.
3. Extract the *passages* around candidate seeds from the documents and join them to the chunks by seed.
4. Score each pair with word-level Smith-Waterman local alignment.

Words are runs of letters and digits, so matching ignores case, punctuation and layout. Only a Bloom filter of bounded
size is broadcast, regardless of benchmark size, and only passages that pass the filter are shuffled.
Seeds that occur in the same set of chunks form a *family*, which a passage joins once however many of those seeds it
contains. Pairs are repartitioned by passage and chunk to avoid skew from large families or frequently copied items.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fieldtally.llm import arrays
from fieldtally.llm.columns import ROW_KEY_TYPE, row_key, text_column
from fieldtally.llm.hashing import hash_ngrams, hashed_words, mix64
from fieldtally.operators.joins import lookup_join
from fieldtally.session import get_shuffle_partitions
from fieldtally.sources.scratch import materialize

SEED_WORDS = 3
CHUNK_WORDS = 64
MATCH, MISMATCH, GAP = 2, -1, -1

# Seeds in the same document block share a passage, with enough context to cover a chunk with inserted words.
_BLOCK_WORDS = 128
_CONTEXT_WORDS = CHUNK_WORDS * 3 // 2
# Smoothing term added to the total word count, so that words do not look common just because the corpus is small.
_UNSEEN_WORDS = 100_000
_PAIRS_PER_SLICE = 256
_BITMAP_BITS_PER_HASH = 1 << 10
_LARGEST_BITMAP_BITS = 1 << 26


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for selecting seed trigrams and accepting alignments as matches.

    A trigram is rare if its words would co-occur by chance less than once in ``2 ** seed_bits`` positions, regardless
    of how many chunks contain it. Each chunk's ``min_seeds`` rarest trigrams are always seeds. Detection of an item
    is therefore independent of the other items.

    A match must reach ``min_similarity`` of the chunk's self-alignment score, and at least the score of ``min_words``
    matching words (or the whole chunk, if shorter). The threshold is capped at the score of ``enough_words`` matching
    words so that excerpts are also detected.
    """

    seed_bits: float = 24.0
    min_seeds: int = 4
    min_similarity: float = 0.55
    min_words: int = 8
    enough_words: int = 13

    def needed_score(self, chunk_length: Column) -> Column:
        required_words = greatest(
            self.min_similarity * chunk_length, least(chunk_length, lit(self.min_words))
        )
        return MATCH * least(required_words, lit(self.enough_words))


DEFAULT_RULES = MatchRules()


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its best match against the benchmark's ``text``.

    The match consists of the ``item_id``, the alignment ``score``, a ``similarity`` from 0 to 1, and the document word
    range from ``start_word`` to ``end_word`` (exclusive). These are null for clean rows, including null and empty
    texts. Ties are broken by smallest item id, then earliest position. Items with a null id still match; items with
    fewer than three words are indistinguishable from ordinary text and never match.
    """
    matches = _find_best_matches(docs, benchmark, rules)
    return lookup_join(docs.select(row_key(docs)), matches, ["row_key"], "left").select(
        "row_key.doc_id",
        isnotnull("score").alias("contaminated"),
        *matches.drop("row_key").columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags and return the rest unchanged."""
    keyed_docs = docs.select(row_key(docs), struct("*").alias("row"))
    return lookup_join(
        keyed_docs, _find_best_matches(docs, benchmark, rules), ["row_key"], "left_anti"
    ).select("row.*")


def smith_waterman(
    chunks: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, passage start and passage end of the best local alignment for each pair of rows.

    The two matrices must be padded with different values. The DP tables of all pairs are filled together, row by row.
    Each cell stores its score times ``scale`` plus the start column of its alignment.
    """
    scale = passages.shape[1] + 1
    columns = np.arange(scale, dtype=np.int32)
    gap_penalties = GAP * scale * columns
    dp_row = np.tile(columns, (len(passages), 1))
    best = dp_row.copy()
    for word in chunks.T:
        match_scores = np.where(
            passages == word[:, None],
            np.int32(MATCH * scale),
            np.int32(MISMATCH * scale),
        )
        dp_row[:, 1:] = np.maximum(
            np.maximum(dp_row[:, :-1] + match_scores, dp_row[:, 1:] + GAP * scale),
            columns[1:],
        )
        dp_row = np.maximum.accumulate(dp_row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, dp_row, out=best)
    ends = (best // scale).argmax(axis=1)
    return *np.divmod(best[np.arange(len(best)), ends], scale), ends


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    texts = docs.select(row_key(docs), text_column(docs))
    chunks = _chunk_benchmark(benchmark)
    seeds = _select_rare_seeds(chunks, texts, rules)
    passages = _extract_candidate_passages(texts, _build_bloom_filter(seeds, "seed"))

    passage_key = ["row_key", "block"]
    families, members = _group_seeds(seeds)
    family_hits = lookup_join(
        passages.select(*passage_key, explode("seeds").alias("seed")),
        families,
        ["seed"],
    )
    family_hits = (
        family_hits.select(*passage_key, "family")
        .repartition(get_shuffle_partitions(docs.sparkSession), *passage_key, "family")
        .distinct()
    )
    chunk_hits = lookup_join(family_hits, members, ["family"])
    pairs = (
        chunk_hits.select(*passage_key, "piece")
        .distinct()
        .join(passages.drop("seeds").distinct(), passage_key)
    )
    pairs = lookup_join(
        pairs,
        chunks.withColumnRenamed("words", "piece_words"),
        ["piece"],
        sample_from=chunk_hits,
    )
    aligned = pairs.repartition(
        get_shuffle_partitions(docs.sparkSession), *passage_key, "piece"
    ).mapInArrow(
        _align_batches,
        f"row_key {ROW_KEY_TYPE}, item_id bigint, n_words int, score int, start_word bigint, end_word bigint",
    )
    similarity = (col("score") / (MATCH * col("n_words"))).alias("similarity")
    match = struct("item_id", "score", similarity, "start_word", "end_word")
    sort_key = struct(
        -col("score"), isnull("item_id"), "item_id", "start_word", "end_word", "n_words"
    )
    matches = aligned.filter(col("score") >= rules.needed_score(col("n_words")))
    best_matches = matches.groupBy("row_key").agg(
        min_by(match, sort_key).alias("match")
    )
    return materialize(best_matches.select("row_key", "match.*"), "leaks")


def _chunk_benchmark(benchmark: DataFrame) -> DataFrame:
    """Split items into distinct chunks, each with a ``piece`` key, hashed ``words`` and its smallest ``item_id``."""

    def hash_words(texts: pa.Array) -> pa.Array:
        slices = (
            hashed_words(texts[rows]) for rows in arrays.slice_by_text_bytes(texts)
        )
        return pa.concat_arrays(
            [
                arrays.to_list_array(hashes.view(np.int64), offsets)
                for hashes, offsets in slices
            ]
        )

    items = benchmark.select(
        col("item_id").cast("bigint"),
        arrow_udf(hash_words, "array<bigint>")(text_column(benchmark)).alias("words"),
    )
    stride = CHUNK_WORDS // 2
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    chunks = items.withColumn(
        "words",
        explode(transform(starts, lambda start: F.slice("words", start, CHUNK_WORDS))),
    )
    deduplicated = (
        chunks.filter(size("words") >= SEED_WORDS)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    return materialize(
        deduplicated.withColumn("piece", xxhash64("words")), "benchmark-pieces"
    )


def _select_rare_seeds(
    chunks: DataFrame, texts: DataFrame, rules: MatchRules
) -> DataFrame:
    def explode_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = arrays.flatten_lists(batch["words"])
            seeds, positions = hash_ngrams(words.view(np.uint64), offsets, SEED_WORDS)
            chunk_ids = batch["piece"].take(
                arrays.offsets_to_row_indices(offsets)[positions]
            )
            for step in range(SEED_WORDS):
                columns = [
                    chunk_ids,
                    seeds.view(np.int64),
                    np.full(len(positions), step),
                    words[positions + step],
                ]
                yield pa.record_batch(columns, ["piece", "seed", "step", "word"])

    words = chunks.mapInArrow(
        explode_trigrams, "piece bigint, seed bigint, step bigint, word bigint"
    )
    words = materialize(words.distinct(), "trigrams")
    counts = _count_words(texts, _build_bloom_filter(words, "word"))
    total_words = (counts.agg(F.sum("count")).first()[0] or 0) + _UNSEEN_WORDS
    surprisal = F.sum(
        log2(total_words / (coalesce("count", lit(0)) + 1)).cast("decimal(9, 3)")
    ).alias("bits")
    scored = materialize(
        lookup_join(words, counts, ["word"], "left")
        .groupBy("piece", "seed")
        .agg(surprisal),
        "rarity",
    )

    rank = row_number().over(Window.partitionBy("piece").orderBy(desc("bits"), "seed"))
    flagged = scored.withColumn(
        "chosen", (col("bits") >= rules.seed_bits) | (rank <= rules.min_seeds)
    )
    return materialize(flagged.filter("chosen").select("seed", "piece"), "seeds")


def _group_seeds(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the seed-to-family and family-to-chunk mappings. A seed's ``family`` is a hash of its set of chunks."""
    families = materialize(
        seeds.groupBy("seed").agg(bit_xor("piece").alias("family")), "seed-families"
    )
    representative_seeds = families.groupBy("family").agg(F.min("seed").alias("seed"))
    return families, materialize(
        lookup_join(seeds, representative_seeds, ["seed"]).drop("seed"),
        "family-members",
    )


def _count_words(texts: DataFrame, word_filter: Broadcast) -> DataFrame:
    """Count corpus occurrences of each ``word`` that passes the Bloom filter. All others are counted under word 0."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, counts = np.unique(
                hashed_words(batch["text"])[0], return_counts=True
            )
            is_hit = _bloom_might_contain(word_filter.value, words)
            columns = [
                np.append(words[is_hit].view(np.int64), 0),
                np.append(counts[is_hit], counts[~is_hit].sum()),
            ]
            yield pa.record_batch(columns, ["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def _extract_candidate_passages(texts: DataFrame, seed_filter: Broadcast) -> DataFrame:
    """Extract the ``words`` around the candidate ``seeds`` in each text ``block``, starting at ``first_word``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = hashed_words(batch["text"])
            trigrams, positions = hash_ngrams(words, offsets, SEED_WORDS)
            is_hit = _bloom_might_contain(seed_filter.value, trigrams)
            positions = positions[is_hit]
            rows = np.searchsorted(offsets, positions, "right") - 1
            blocks = (positions - offsets[rows]) // _BLOCK_WORDS
            bounds = arrays.find_run_offsets(offsets[rows] + blocks)
            rows = rows[bounds[:-1]]
            starts = np.maximum(positions[bounds[:-1]] - _CONTEXT_WORDS, offsets[rows])
            lengths = (
                np.minimum(
                    positions[bounds[1:] - 1] + _CONTEXT_WORDS, offsets[rows + 1]
                )
                - starts
            )
            passage_words = words[arrays.concatenate_ranges(starts, lengths)]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(rows),
                    "block": blocks[bounds[:-1]],
                    "first_word": starts - offsets[rows],
                    "words": arrays.to_list_array(
                        passage_words.view(np.int64), arrays.lengths_to_offsets(lengths)
                    ),
                    "seeds": arrays.to_list_array(
                        trigrams[is_hit].view(np.int64), bounds
                    ),
                }
            )

    schema = f"row_key {ROW_KEY_TYPE}, block bigint, first_word bigint, words array<bigint>, seeds array<bigint>"
    return materialize(texts.mapInArrow(extract_passages, schema), "passages")


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIRS_PER_SLICE):
            pairs = batch.slice(offset, _PAIRS_PER_SLICE)
            scores, starts, ends = smith_waterman(
                arrays.to_padded_matrix(
                    *arrays.flatten_lists(pairs["piece_words"]), fill=0
                ),
                arrays.to_padded_matrix(*arrays.flatten_lists(pairs["words"]), fill=1),
            )
            yield pa.record_batch(
                {
                    "row_key": pairs["row_key"],
                    "item_id": pairs["item_id"],
                    "n_words": pairs["piece_words"].value_lengths(),
                    "score": scores,
                    "start_word": pairs["first_word"].to_numpy() + starts,
                    "end_word": pairs["first_word"].to_numpy() + ends,
                }
            )


def _build_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a Bloom filter (at most 8 MB) of a hash column. Saturation only adds false positives to the join."""
    num_slots = max(
        min(_BITMAP_BITS_PER_HASH << df.count().bit_length(), _LARGEST_BITMAP_BITS)
        // 64,
        1,
    )

    def compute_slot_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, masks = _bloom_slots_and_masks(
                batch[column].to_numpy().view(np.uint64), num_slots
            )
            yield pa.record_batch({"slot": slots, "bits": masks.view(np.int64)})

    slot_masks = df.select(column).mapInArrow(
        compute_slot_masks, "slot bigint, bits bigint"
    )
    slots, masks = slot_masks.groupBy("slot").agg(bit_or("bits")).toArrow().columns
    bitmap = np.zeros(num_slots, np.uint64)
    bitmap[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(bitmap)


def _bloom_might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots, masks = _bloom_slots_and_masks(hashes, len(bitmap))
    return bitmap[slots] & masks == masks


def _bloom_slots_and_masks(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to two bits in the same 64-bit word, so that a membership test takes one memory access."""
    mixed = mix64(hashes)
    return (mixed >> 24 & num_slots - 1).view(np.int64), 1 << (mixed >> 58) | 1 << (
        mixed >> 52 & 63
    )
