"""Elias-Fano encoding of non-decreasing sequences, with vectorized lookups directly on the compressed data."""

from typing import NamedTuple

import numpy as np

from crawlframe.llm.arrays import sliding_uint64_view, lower_bounds, sizes_to_offsets

# Lookup table: position of the k-th set bit, for every byte value and every k below 8.
_SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: -(byte >> bit & 1)) for byte in range(256)],
    np.uint8,
).ravel()


class EliasFano(NamedTuple):
    """A non-decreasing integer sequence stored in about ``2 + log2(max_value / count)`` bits per value.

    The low bits of each value are packed into ``lows``. The high bits are unary-coded in ``highs``: a one per value,
    and a zero before each bucket. ``ones`` and ``zeros`` hold the cumulative bit counts before each 64-bit word.
    ``shape`` holds the number of low bits and the maximum value. All fields are plain arrays and may be views of a
    memory-mapped file.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted, non-empty array of non-negative integers."""
        count, max_value = len(values), int(values[-1])
        low_bits = max((max_value // count).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.astype("<i8")[:, None].view(np.uint8), 1, low_bits, "little"
        )
        lows = np.pad(np.packbits(bits, bitorder="little"), (0, 16))
        unary = np.zeros(((max_value >> low_bits) + count + 2 + 63) // 64 * 64, bool)
        unary[(values >> low_bits) + np.arange(1, count + 1)] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones, zeros = (
            sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            for words in (highs, ~highs)
        )
        return cls(np.array([low_bits, max_value]), lows, highs, ones, zeros)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(indices, ones=True) - indices - 1) << self.shape[
            0
        ] | self._lows_at(indices)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value's first occurrence, or -1 if it is absent. Uses a successor search."""
        low_bits, max_value = self.shape
        high = np.minimum(values, max_value) >> low_bits
        low = values & ((1 << low_bits) - 1)
        bucket_positions = self._select(high, ones=False)
        starts = bucket_positions - high
        ends = self._next_zero(bucket_positions, high) - high - 1
        indices = lower_bounds(self._lows_at, starts, ends, low)
        return np.where(
            (values <= max_value) & (indices < ends) & (self._lows_at(indices) == low),
            indices,
            -1,
        )

    def _lows_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.shape[0]
        lows = sliding_uint64_view(self.lows)[bit_offsets >> 3].view(np.int64)
        bit_offsets &= 7
        lows >>= bit_offsets
        lows &= (1 << self.shape[0]) - 1
        return lows

    def _next_zero(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the position in ``highs`` of the next zero after each given zero, nearly always in the same word."""
        remaining_bits = (
            ~self.highs[positions >> 6] >> (positions & 63).view(np.uint64) >> 1
        )
        next_positions = positions + np.bitwise_count(
            remaining_bits ^ (remaining_bits - 1)
        )
        misses = np.flatnonzero(remaining_bits == 0)
        next_positions[misses] = self._select(ranks[misses] + 1, ones=False)
        return next_positions

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in ``highs`` of the ones with the given ranks, or of the zeros if ``ones`` is false."""
        rank_index = self.ones if ones else self.zeros
        ranks = ranks.astype(np.uint32)
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        words = self.highs[word_idx] if ones else ~self.highs[word_idx]
        remaining = (ranks - rank_index[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(word_idx), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_counts = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = remaining >= lower_counts
            shift = in_upper_half * np.uint8(8 * half_dtype().nbytes)
            words = words >> shift
            remaining = remaining - lower_counts * in_upper_half
            bit_offsets = bit_offsets + shift
        return (
            64 * word_idx
            + bit_offsets
            + _SELECT_IN_BYTE[words.astype(np.uint8).astype(np.intp) << 3 | remaining]
        )
