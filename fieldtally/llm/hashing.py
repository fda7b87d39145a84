"""Vectorized hashing of words, n-grams and byte windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm.arrays import flatten_strings, find_true_runs

# 2**64 divided by the golden ratio. It is odd, so it has an inverse modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

# Matches a character from a script written without spaces, or a non-ASCII, non-word character.
_WORD_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with an xorshift and a multiply to diffuse input differences across all bits."""
    return (values ^ (values >> 32)) * MULTIPLIER


class RangeHasher:
    """Computes polynomial hashes of ranges in a buffer of up to ``capacity`` bytes, in constant time per range."""

    def __init__(self, capacity: int):
        self._powers = np.cumprod(np.broadcast_to(MULTIPLIER, capacity))
        self._inverses = np.cumprod(np.broadcast_to(_MULTIPLIER_INVERSE, capacity))

    def hash(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive word hashes and per-text offsets. A word is a run of letters and digits.

    Each Chinese or Japanese character counts as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _WORD_BREAK_PATTERN, r" \1 "
    )
    data, offsets = flatten_strings(pc.binary_join_element_wise(normalized, "", " "))
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data))
    return RangeHasher(len(data)).hash(data, starts, ends), np.searchsorted(
        starts, offsets
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word n-gram within a row, and the index of its first word in ``hashes``."""
    num_windows = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_windows, np.uint64)
    is_within_row = np.ones(num_windows, bool)
    for step in range(n):
        ngram_hashes = mix64(ngram_hashes + hashes[step : step + num_windows])
        boundary_windows = (
            offsets[(offsets >= step) & (offsets < num_windows + step)] - step
        )
        is_within_row[boundary_windows] &= step == 0
    return ngram_hashes[is_within_row], np.flatnonzero(is_within_row)
