"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, and each
later level holds the next chunk of the values that need one. A bitmap marks chunks that continue, and a chunk's rank
(the number of set bits before it) is the index of its continuation. A rank directory gives constant-time lookups.

The encoding is an array of little-endian 64-bit words: the number of levels, each level's width and length, and then
each level's chunks, bitmap and directory. The last level has only chunks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_RANK = 16
_BITS_PER_RANK = 64 * _WORDS_PER_RANK
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK
_PACK_BATCH_SIZE = 64 << 12


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of the given unsigned 32-bit values."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best_by_bit: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best_by_bit[low] = min(
            (
                counts_by_bit[low] * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def _count_chunk_words(width: int, length: int) -> int:
    """Count the words for full 64-chunk groups, plus a padding word so an 8-byte read at any chunk stays in bounds."""
    return -(-length // 64) * width + 1


def _count_rank_blocks(length: int) -> int:
    return length // _BITS_PER_RANK + 1


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Each group of 64 fills `width` words, so chunks at the same index in a group share a shift."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 64)
        lane_u64 = lane.astype(WORD_DTYPE)
        words[word_index] |= lane_u64 << shift
        if shift + width > 64:
            words[word_index + 1] |= lane_u64 >> (64 - shift)
    return words.T.ravel()


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit values as words, in chunks of `widths` bits (default: `optimal_chunk_widths`)."""
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)).bit_length() > sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    values = values.astype(np.uint16) if sum(widths) <= 16 else values
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        for start in range(0, len(values), _PACK_BATCH_SIZE):
            sections.append(
                _pack_chunks(
                    values[start : start + _PACK_BATCH_SIZE] & ((1 << width) - 1), width
                )
            )
        sections.append(np.zeros(1, WORD_DTYPE))
        if level < len(widths):
            has_next = values >= 1 << width
            flags = np.packbits(has_next, bitorder="little")
            bitmap = np.pad(
                flags,
                (0, _count_rank_blocks(len(values)) * _BITS_PER_RANK // 8 - len(flags)),
            ).view(WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_RANK)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values[has_next]
            values >>= width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


class _Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            self.chunks.nbytes - 7, WORD_DTYPE, self.chunks, strides=(1,)
        )
        bit_pos = indices * self.width
        return (unaligned[bit_pos >> 3] >> (bit_pos & 7).astype(np.uint8)).astype(
            np.uint32
        ) & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8))
            & 1
        ).view(bool)

    def ranks(self, indices: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(indices, _BITS_PER_RANK)
        prefix_bits = (
            (offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK))
            .clip(0, 64)
            .astype(WORD_DTYPE)
        )
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks] & ~(
            ~np.uint64(0) << prefix_bits
        )
        return (
            self.directory[blocks]
            + np.bitwise_count(words).sum(axis=1, dtype=WORD_DTYPE)
        ).astype(np.int64)


class Codes:
    """A random-access view over encoded words, such as a memory-mapped file. Lookups read only the words they need."""

    def __init__(self, words: np.ndarray):
        offset = 1 + 2 * int(words[0])
        shapes = words[1:offset].reshape(-1, 2).tolist()
        self._length = shapes[0][1]
        self._levels = []
        for level, (width, length) in enumerate(shapes, 1):
            n_blocks = _count_rank_blocks(length) if level < len(shapes) else 0
            section_ends = np.cumsum(
                [
                    _count_chunk_words(width, length),
                    n_blocks * _WORDS_PER_RANK,
                    n_blocks,
                ]
            )
            self._levels.append(
                _Level(width, *np.split(words[offset:], section_ends)[:3])
            )
            offset += section_ends[-1]

    def __len__(self) -> int:
        return self._length

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at arbitrary indices, in one step per level."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"there are only {len(self)} values")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.continues(indices)
                pending = pending[has_next]
                indices = level.ranks(indices[has_next])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. Chunks are contiguous, so each level needs only two rank queries."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"there are only {len(self)} values")
        return self._from_level(0, start, stop)

    def _from_level(self, level_index: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[level_index]
        indices = np.arange(start, stop)
        values = level.chunks_at(indices)
        if level_index + 1 < len(self._levels):
            high_bits = self._from_level(
                level_index + 1, *level.ranks(np.array([start, stop]))
            )
            values[np.flatnonzero(level.continues(indices))] |= high_bits << level.width
        return values
