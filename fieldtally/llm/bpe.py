"""Byte-level BPE encoding and decoding using a token ranks file.

The distinct pre-tokenized pieces in a batch are bucketed by length and padded into matrices of token ids. At each
step, every row merges its leftmost lowest-rank pair and shifts the following tokens left. Only the two pairs adjacent
to the merge are looked up again in a hash table, and finished rows are removed from the matrix. Documents are
independent, so no shuffle is needed.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from fieldtally.llm import arrays
from fieldtally.llm.columns import doc_id_column, text_column
from fieldtally.llm.hashing import MULTIPLIER
from fieldtally.llm.shared import PortableBroadcast
from fieldtally.llm.word_cache import SPLIT_PATTERN, WordCache
from fieldtally.sources.files import read_text_file

# Sentinel used as row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
# Cap the vocabulary size because it is broadcast to every executor.
MAX_TOKENS = 1 << 20
# Matrix merging is quadratic in row width, so longer pieces use a heap to apply the same merges in the same order.
MAX_ROW_WIDTH = 1024
WORD_CACHE_SIZE = 1 << 19


class MergeTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, NO_TOKEN, np.int32)
        keys, slots = self._keys_and_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._keys_and_slots(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )


class Vocabulary:
    """Byte-string tokens ordered by rank, plus the pre-tokenization regex. A token's rank is also its id."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(tokens) > MAX_TOKENS or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and at most {MAX_TOKENS} in all"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pattern = pattern
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = list(map(regex.compile(self._pattern).findall, texts.to_pylist()))
        pieces = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
        ids = self._merge_pieces(pieces.dictionary).take(pieces.indices)
        return arrays.concatenate_lists(
            ids, arrays.lengths_to_offsets(list(map(len, matches)))
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return :meth:`encode`, wrapped in a word cache for speed if the pattern is known to be safe to cache."""
        if self._pattern != SPLIT_PATTERN:
            return self.encode
        return WordCache(
            self.encode, pc.binary_length(self._tokens).to_numpy(), WORD_CACHE_SIZE
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        values, offsets = arrays.flatten_lists(ids)
        data, token_offsets = arrays.flatten_strings(self._tokens.take(values))
        return arrays.to_binary_array(data, token_offsets[offsets])

    def _merge_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece into one buffer at the piece's byte offset, then compact the buffer."""
        data, offsets = arrays.flatten_strings(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), NO_TOKEN, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        needs_merge = ids[starts] == NO_TOKEN
        widths = 1 << np.ceil(np.log2(lengths)).astype(int)
        for width in np.unique(widths[needs_merge & (lengths <= MAX_ROW_WIDTH)]):
            rows = needs_merge & (widths == width)
            byte_ids = self._byte_ids[
                data[arrays.concatenate_ranges(starts[rows], lengths[rows])]
            ]
            self._merge_rows(
                arrays.to_padded_matrix(
                    byte_ids, arrays.lengths_to_offsets(lengths[rows]), NO_TOKEN
                ),
                starts[rows],
                ids,
            )
        if len(long_rows := np.flatnonzero(needs_merge & (lengths > MAX_ROW_WIDTH))):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for row in long_rows:
                merged = _merge_long_piece(pieces[row].as_py(), ranks)
                ids[starts[row] : starts[row] + len(merged)] = merged
        is_token = ids != NO_TOKEN
        return arrays.to_list_array(
            ids[is_token], arrays.lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(
        self, matrix: np.ndarray, starts: np.ndarray, out: np.ndarray
    ) -> None:
        """Fully merge each row and write it to ``out`` at its start offset. Sentinel padding avoids bounds checks."""
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
        ranks = self._pairs.lookup(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ranks)), pos]
            is_active = merged != NO_TOKEN
            row, column = np.nonzero(~is_active[:, None] & (tokens != NO_TOKEN))
            out[starts[row] + column - 1] = tokens[row, column]
            tokens, ranks, starts, pos, merged = (
                arr[is_active] for arr in (tokens, ranks, starts, pos, merged)
            )

            row = np.arange(len(tokens))
            is_prefix = np.arange(ranks.shape[1]) < pos[:, None]
            tokens = np.where(is_prefix, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[row, pos] = merged
            ranks[row, pos - 1] = self._pairs.lookup(tokens[row, pos - 1], merged)
            ranks[row, pos] = self._pairs.lookup(merged, tokens[row, pos + 1])


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one Base64-encoded token and its rank per line. Ranks must be contiguous from 0."""
    lines = map(str.split, read_text_file(spark, path).strip().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if not tokens:
        raise FileNotFoundError(f"No ranks at {path}")
    return Vocabulary([tokens[rank] for rank in range(len(tokens))], pattern)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, with no special tokens. Null or empty text yields no ids.

    ``with_decoded`` adds the ``decoded`` bytes, which avoids a second pass for round-trip verification.
    """
    broadcast = PortableBroadcast(
        docs.sparkSession,
        vocabulary,
        prepare=lambda vocab: (vocab.encoder(), vocab.decode),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = broadcast.value
        for batch in arrays.split_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return docs.select(doc_id_column(docs), text_column(docs)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from each row's ``ids``. Nulls yield no bytes; unknown ids raise."""
    broadcast = PortableBroadcast(encoded.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_by_size(
                batch["ids"].value_lengths().to_numpy(), arrays.SLICE_BYTES
            ):
                chunk = batch[rows]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": broadcast.value.decode(chunk["ids"]),
                    }
                )

    ids = coalesce(array_compact("ids"), array()).alias("ids")
    return encoded.select(doc_id_column(encoded), ids).mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply merges from a heap to a linked list of byte ranges, skipping stale entries whose boundaries changed."""
    next_boundary = list(range(1, len(piece) + 2))
    prev_boundary = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int, end: int) -> None:
        if start >= 0 and end <= len(piece) and piece[start:end] in ranks:
            heapq.heappush(
                heap, (ranks[piece[start:end]], start, next_boundary[start], end)
            )

    for pos in range(len(piece) - 1):
        push_candidate(pos, pos + 2)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if next_boundary[left] == middle and next_boundary[middle] == right:
            next_boundary[left], next_boundary[middle], prev_boundary[right] = (
                right,
                None,
                left,
            )
            push_candidate(prev_boundary[left], right)
            push_candidate(left, next_boundary[right])
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_boundary[:-1]) if end
    ]
