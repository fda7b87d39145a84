"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): the file format of token shards.

Ids are assigned codes by descending frequency, and each code is split into chunks, least significant bits first.
Level ``n`` stores the ``n``-th chunk of every code that has one, plus a continuation bitmap. The number of set bits
before a position gives the position in the next level, and a rank directory provides that count in constant time.
Any token can therefore be read in a few memory accesses, without decoding its neighbours.

A file is ``MAGIC`` followed by sections, each a little-endian 64-bit byte length and a payload padded to a multiple
of 8 bytes. The first holds the ids sorted by frequency (uint32). Each level adds its chunks, bitmap and rank
directory (uint32).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fieldtally.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
CHUNK_BITS = (8, 4, 4, 8)
ID_LIMIT = 1 << sum(CHUNK_BITS)
# Number of 64-bit bitmap words per rank directory entry. Each entry counts the set bits before its block.
WORDS_PER_RANK_ENTRY = 4


def encode_ids(ids: np.ndarray) -> bytes:
    """Serialize a sequence of ids to the shard file format. Ids must be less than ``ID_LIMIT``."""
    unique_ids, counts = np.unique(ids, return_counts=True)
    by_frequency = unique_ids[np.argsort(-counts, kind="stable")]
    id_to_code = np.zeros(unique_ids.max(initial=0) + 1, np.uint32)
    id_to_code[by_frequency] = np.arange(len(by_frequency))

    sections, remaining = [by_frequency.astype("<u4")], id_to_code[ids]
    for bits in CHUNK_BITS:
        chunks = _pad_to_multiple(remaining.astype(np.uint8) & (1 << bits) - 1, 2)
        has_next = remaining >= 1 << bits
        # Append one extra bit so that rank queries also work one position past the end.
        bitmap = _pad_to_multiple(
            np.packbits(np.append(has_next, False), bitorder="little"),
            8 * WORDS_PER_RANK_ENTRY,
        )
        directory = lengths_to_offsets(np.bitwise_count(bitmap.view("<u8")))[
            :-1:WORDS_PER_RANK_ENTRY
        ]
        sections += [
            chunks if bits == 8 else chunks[::2] | chunks[1::2] << 4,
            bitmap,
            directory.astype("<u4"),
        ]
        remaining = remaining.compress(has_next) >> bits
    return MAGIC + b"".join(
        section.nbytes.to_bytes(8, "little")
        + _pad_to_multiple(section.view(np.uint8), 8).tobytes()
        for section in sections
    )


@dataclass(frozen=True)
class _Level:
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.bits
        return self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.bits) - 1

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def between(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks in ``[start, end)`` and the relative indices of those with the continuation bit set."""
        chunks = (
            self.chunks[start:end]
            if self.bits == 8
            else self.chunks_at(np.arange(start, end))
        )
        bits = np.unpackbits(
            self.bitmap[start // 8 : end // 8 + 1], bitorder="little"
        ).view(bool)
        return chunks.astype(np.int64), np.flatnonzero(bits[start % 8 :][: end - start])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        entries, bit_offsets = np.divmod(positions, 64 * WORDS_PER_RANK_ENTRY)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_RANK_ENTRY), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.view("<u8").reshape(-1, WORDS_PER_RANK_ENTRY)[entries]
        return self.directory.view("<u4")[entries] + np.bitwise_count(
            words << 64 - prefix_bits
        ).sum(1, dtype=np.int64)


class DacReader:
    """Reads ids directly from a shard's bytes, which may be memory-mapped."""

    def __init__(self, buffer: bytes | memoryview):
        by_frequency, *level_sections = _iter_sections(np.frombuffer(buffer, np.uint8))
        self._by_frequency = by_frequency.view("<i4")
        self._levels = [
            _Level(bits, *level_sections[3 * n : 3 * n + 3])
            for n, bits in enumerate(CHUNK_BITS)
        ]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        return self._by_frequency[self._numbers_at(positions, 0)]

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``. The range is contiguous in each level, so only its bounds are ranked."""
        return self._by_frequency[self._numbers_between(start, end, 0)]

    def _numbers_at(self, positions: np.ndarray, depth: int) -> np.ndarray:
        level = self._levels[depth]
        codes = level.chunks_at(positions)
        has_next = level.continues_at(positions)
        if has_next.any():
            codes[has_next] |= (
                self._numbers_at(level.rank(positions[has_next]), depth + 1)
                << level.bits
            )
        return codes

    def _numbers_between(self, start: int, end: int, depth: int) -> np.ndarray:
        level = self._levels[depth]
        codes, continued_idx = level.between(start, end)
        if len(continued_idx):
            codes[continued_idx] |= (
                self._numbers_between(*level.rank(np.array([start, end])), depth + 1)
                << level.bits
            )
        return codes


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _iter_sections(buffer: np.ndarray) -> Iterator[np.ndarray]:
    if buffer[: len(MAGIC)].tobytes() != MAGIC:
        raise ValueError("Not a token shard")
    offset = len(MAGIC)
    for _ in range(1 + 3 * len(CHUNK_BITS)):
        size = int.from_bytes(buffer[offset : offset + 8].tobytes(), "little")
        offset += 8
        if offset + size > len(buffer):
            raise ValueError("The token shard is cut short")
        yield buffer[offset : offset + size]
        offset += size + -size % 8
