"""Executor-side NumPy helpers for ragged arrays, hashing, and word and character tokenization of text batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word delimiters: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# SplitMix64 constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_boundaries(sizes: np.ndarray, limit: int) -> list[int]:
    """Return chunk boundaries from 0 to ``len(sizes)``. A chunk's total size exceeds ``limit`` by at most one row."""
    return [
        *np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)),
        len(sizes),
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of non-negative 64-bit integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    # Packing each index into its value's spare bits and sorting is several times faster than argsort.
    packed = values << index_bits | np.arange(len(values))
    packed.sort()
    sorted_values = packed >> index_bits
    inverse = np.empty_like(packed)
    is_run_start = run_start_mask(sorted_values)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_run_start) - 1
    return sorted_values[np.flatnonzero(is_run_start)], inverse


def lower_bounds(
    value_at: Callable[[np.ndarray], np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Find the first index with a value >= the target in each sorted range, using vectorized binary search.

    ``value_at`` is also called with the start of each empty range, but that result is ignored.
    """
    positions, sizes = starts.copy(), ends - starts
    # Range sizes are skewed (many short, few long), so converged searches are periodically dropped from the active set.
    active = np.flatnonzero(sizes > 1)
    while len(active):
        active_positions = positions[active]
        active_sizes = sizes[active]
        active_targets = targets[active]
        while 2 * np.count_nonzero(unfinished := active_sizes > 1) > len(active):
            halves = active_sizes >> 1
            active_positions += halves * (
                value_at(active_positions + halves) < active_targets
            )
            active_sizes -= halves
        positions[active], sizes[active] = active_positions, active_sizes
        active = active[unfinished]
    return positions + sizes * (value_at(positions) < targets)


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric Arrow list array, treating nulls as empty lists."""
    return (
        sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def to_binaries(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binaries(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_rows(table: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Varint-encode a table of non-negative integers as one binary per group of rows. Groups begin at ``starts``."""
    values = table.ravel()
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1] + 9, np.uint8)
    # Write high-order bytes first, so anything written past the end of a short varint is overwritten by later values.
    for byte in reversed(range(sizes.max(initial=0))):
        data[byte:][offsets[:-1]] = (values >> 7 * byte).astype(np.uint8) | (
            sizes > byte + 1
        ).view(np.uint8) << 7
    return to_binaries(offsets[np.append(starts * table.shape[1], len(values))], data)


def unpack_rows(packed: pa.Array, num_columns: int) -> np.ndarray:
    """Decode the output of ``pack_rows`` into a table with ``num_columns`` columns."""
    _, data = from_binaries(packed)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 0x7F
    return values.reshape(-1, num_columns)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def to_code_points(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and code points of the lowercased texts, each with ``padding`` spaces on both sides."""
    spaces = " " * padding
    padded = pc.binary_join_element_wise(
        spaces, pc.utf8_lower(texts).cast(pa.string()), spaces, ""
    )
    joined = str(from_binaries(padded)[1], "utf-8")
    return sizes_to_offsets(pc.utf8_length(padded).to_numpy()), np.frombuffer(
        joined.encode("utf-32-le"), np.uint32
    )


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        text_offsets, data = from_binaries(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        )
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self._inside = self._data != ord(" ")
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        return to_binaries(sizes_to_offsets(self._lengths), self._data[self._inside])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(self._lengths.astype(np.uint64) * GOLDEN_RATIO ^ self.stems(8))
        pending = np.flatnonzero(self._lengths > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            left = self._lengths[pending] - pos
            block = (
                sliding_uint64_view(self._data)[self._starts[pending] + pos]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[left > 8]
        for word_idx, start, length in zip(
            pending, self._starts[pending], self._lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._data[start : start + length]
            )
        return hashes

    def stems(self, prefix_len: int) -> np.ndarray:
        """Return the first ``prefix_len`` bytes (at most eight) of each word, packed into an integer."""
        return (
            sliding_uint64_view(self._data)[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self._lengths, prefix_len)]
        )

    def spaced(
        self, values: np.ndarray, padding: int, fill_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``padding`` fill values after each text's per-word values. Return the new offsets and array."""
        offsets = self.offsets + padding * np.arange(len(self.offsets))
        return offsets, np.insert(
            values, np.repeat(self.offsets[1:], padding), fill_value
        )
