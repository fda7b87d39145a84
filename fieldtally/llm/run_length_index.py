"""A run-length Burrows-Wheeler transform (BWT) index for finding duplicate substrings in a block of byte strings.

The BWT of repetitive text has few runs, and the index stores a few values per run plus two bits per byte.
Suffix array entries are sampled only at the two ends of each run, as in the r-index (Gagie et al., 2020).

Matching statistics are streamed from the end of a string to its start, as in PHONI (Boucher et al., 2021).
Inside a run, the neighbouring suffixes are preceded by the same byte, so both match lengths increase by one. At a
run boundary, the match length on that side is reset using the sampled end of the next run of that byte.
"""

import numpy as np

from fieldtally.llm.arrays import find_run_offsets, lengths_to_offsets

# Two ranks and a position are packed into a 64-bit sort key, which limits the number of symbols per block.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1

# Symbol codes: the block terminator, the separator after each string, and then the byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 4
_SYMBOLS_PER_STEP = 1 << 16
_PREFIX_MASKS = (2 << np.arange(32)) - 1


class RunLengthIndex:
    """A run-length BWT index over the strings in ``data``, delimited by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        text = np.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
            np.int16(_END),
        )
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._offsets = offsets
        # Suffixes that start with a separator sort immediately after the terminator-only suffix.
        self._last_rows = 1 + np.argsort(suffix_array[1 : len(offsets)])
        run_offsets = find_run_offsets(bwt)
        self._run_marks = _build_rank_bitmap(run_offsets[1:-1], len(text))

        # LF mapping sends each run to consecutive rows. Sorted by symbol, the runs cover every row exactly once.
        run_order = np.argsort(bwt[run_offsets[:-1]], kind="stable")
        heads = run_offsets[run_order]
        tails = run_offsets[run_order + 1] - 1
        lf_offsets = lengths_to_offsets(tails + 1 - heads)[:-1] - heads
        head_samples, tail_samples = (
            (suffix_array[rows] - 1) % len(text) for rows in (heads, tails)
        )
        boundary_lcps = np.pad(
            _common_prefix_lengths(text, tail_samples[:-1], head_samples[1:]), 1
        )
        self._runs = np.empty((len(run_order), 5), np.int32)
        self._runs[run_order] = np.stack(
            [heads, tails, lf_offsets, boundary_lcps[:-1], boundary_lcps[1:]],
            axis=1,
            dtype=np.int32,
        )

    @property
    def runs(self) -> int:
        return len(self._runs)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        Matches do not cross string boundaries. The loop is vectorized across strings, one byte of each per step.
        """
        lengths = np.diff(self._offsets)
        longest_first = np.argsort(-lengths)
        rows = self._last_rows[longest_first]
        ends = self._offsets[1:][longest_first]
        prev_lcp = next_lcp = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self._offsets[-1], np.int32)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, num_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:num_active]
            head, tail, lf_offset, head_lcp, tail_lcp = self._runs.take(
                self._run_of(rows), axis=0
            ).T
            prev_lcp = np.where(rows == head, head_lcp, prev_lcp[:num_active] + 1)
            next_lcp = np.where(rows == tail, tail_lcp, next_lcp[:num_active] + 1)
            match_lengths[ends[:num_active] - step] = np.maximum(prev_lcp, next_lcp)
            rows = rows + lf_offset
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        words = self._run_marks[rows >> 5]
        return (words >> 32) + np.bitwise_count(words & _PREFIX_MASKS[rows & 31])


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol of ``text`` must be its only zero."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols")
    positions = np.arange(len(text))
    keys, suffix_array = np.zeros((2, len(text)), np.int64)
    ranks = np.zeros(len(text), np.int32)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys <<= _SYMBOL_BITS
        keys[: max(len(text) - offset, 0)] |= text[offset:]
    prefix_length = _INITIAL_PREFIX_LENGTH
    while True:
        # Pack the position into the low bits, since sorting plain integers is several times faster than an argsort.
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        np.bitwise_and(keys, MAX_SYMBOLS, out=suffix_array)
        keys >>= _POSITION_BITS
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return suffix_array
        ranks[suffix_array[1:]] = np.cumsum(is_new_key, dtype=np.int32)
        np.left_shift(ranks, _POSITION_BITS, out=keys, dtype=np.int64)
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def _build_rank_bitmap(positions: np.ndarray, size: int) -> np.ndarray:
    """Build a bitmap of ``positions``, 32 bits per word, with the count of prior set bits in each word's upper half."""
    bits = np.zeros(size + -size % 32, bool)
    bits[positions] = True
    words = np.packbits(bits, bitorder="little").view("<u4")
    return lengths_to_offsets(np.bitwise_count(words))[:-1] << 32 | words


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each position pair, comparing in growing chunks."""
    lengths = np.zeros(len(left), np.int32)
    pending, num_compared = np.arange(len(left)), 0
    while len(pending):
        offsets = (
            num_compared
            + np.arange(max(min(num_compared, _SYMBOLS_PER_STEP // len(pending)), 1))[
                :, None
            ]
        )
        symbols = text.take(left + offsets, mode="clip")
        is_match = np.logical_and.accumulate(
            (symbols == text.take(right + offsets, mode="clip"))
            & (symbols >= _FIRST_BYTE)
        )
        lengths[pending] = num_compared + is_match.sum(axis=0)
        active = np.flatnonzero(is_match[-1])
        pending = pending[active]
        left = left[active]
        right = right[active]
        num_compared = num_compared + len(offsets)
    return lengths
