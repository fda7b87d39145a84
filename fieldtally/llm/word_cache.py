"""Cache token IDs so that each distinct word is tokenized roughly once per worker.

Under ``SPLIT_PATTERN``, a pre-token never extends from non-whitespace into whitespace or from a letter into
punctuation, and never depends on preceding text. Splitting at these boundaries leaves the tokens unchanged.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm import arrays
from fieldtally.llm.hashing import mix64

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 2 << 20
_BYTES_PER_TEXT = 1 << 12
_MAX_WHITESPACE_CODE_POINT = 0x3000


class WordCache:
    """A caching wrapper that returns the same token IDs as ``encode`` but calls it only for uncached words.

    ``token_lengths`` maps each token ID to its length in bytes. The cache uses about ``50 * max_words`` bytes.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        token_lengths: np.ndarray,
        max_words: int,
    ):
        self._encode = encode
        self._token_bytes = token_lengths
        self._max_words = max_words
        self._space_endings = _space_endings()
        self._hash_bits = (4 * max_words - 1).bit_length()
        # Each hash slot holds one entry. Entry 0 is an empty-word sentinel that never matches.
        self._entry_of_hash = np.zeros(1 << self._hash_bits, np.int32)
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            self._encode_slice(texts[row_slice])
            for row_slice in arrays.slice_by_text_bytes(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays([self._ids[:0], *chunks])

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > self._max_words:
            self._forget_later_words()
        data, offsets = arrays.flatten_strings(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries)
        hashes = (
            _hash_prefix_and_suffix(data, boundaries) >> 64 - self._hash_bits
        ).view(np.int64)
        entries = self._entry_of_hash.take(hashes)
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            entries[misses] = self._entry_of_hash[hashes[misses]] = (
                len(self._words) + new_words.indices.to_numpy()
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.dictionary)]
            )
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
        return arrays.concatenate_lists(
            self._ids.take(entries), np.searchsorted(boundaries, offsets)
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words, concatenating them at safe boundaries because fewer, longer texts are cheaper to tokenize."""
        data, offsets = arrays.flatten_strings(words)
        is_chunk_boundary = ~self._safe_cuts(data)[offsets]
        is_chunk_boundary[arrays.find_run_offsets(offsets[:-1] // _BYTES_PER_TEXT)] = (
            True
        )
        ids = self._encode(
            arrays.to_binary_array(data, offsets[is_chunk_boundary]).cast(pa.string())
        ).flatten()
        return arrays.to_list_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark safe boundaries: ASCII whitespace after non-whitespace, or a period or comma after ``a``-``z``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        prev2 = data[:-2]
        prev1 = data[1:-1]
        current = data[2:]
        is_boundary[2:-1] = (
            ((current == ord(".")) | (current == ord(",")))
            & (prev1 >= ord("a"))
            & (prev1 <= ord("z"))
        )
        space_indices = np.flatnonzero(
            (current == ord(" ")) | ((current >= ord("\t")) & (current <= ord("\r")))
        )
        is_boundary[2:][space_indices] = ~self._space_endings[
            prev2.take(space_indices), prev1.take(space_indices)
        ]
        return is_boundary

    def _forget_later_words(self) -> None:
        """Evict the newest entries, since frequent words tend to be cached first."""
        num_retained = 1 + self._max_words * 3 // 4
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
        self._entry_of_hash[self._entry_of_hash >= num_retained] = 0


def _hash_prefix_and_suffix(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash the first and last eight bytes of each word."""
    windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=(1,))
    excess_bits = (64 - 8 * np.minimum(np.diff(boundaries), 8)).view(np.uint64)
    return mix64(
        mix64(windows[8:][boundaries[:-1]] << excess_bits)
        + (windows[boundaries[1:]] >> excess_bits)
    )


def _space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
