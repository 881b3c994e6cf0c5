"""Task-local word shingling: shingle sets, LSH bands from min-max hashing, and exact Jaccard comparison."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crawlframe.llm.arrays import (
    GOLDEN_RATIO,
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)

# Number of shingles (columns) in each chunk of the dense incidence matrix.
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Each LSH band has ``band_rows`` hash values. The number of bands is chosen so that a pair exactly at the threshold
    shares no band with probability at most ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "The percentage must be 1 to 100, the miss rate between 0 and 1, and the sizes positive."
            )

    @property
    def twin_bands(self) -> int:
        """The number of band pairs. Each group of permutations yields one band of minima and one of maxima."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)
            if band_miss_rate
            else 1
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and sorted, distinct 64-bit shingle hashes. A too-short, non-empty text yields one shingle."""
        words = TokenizedTexts(texts)
        starts, hashes = words.spaced(words.hashes(), self.shingle_words - 1)
        rolling_hashes = hashes
        for shift in range(1, self.shingle_words):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO + hashes[shift:]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        offsets = sizes_to_offsets(counts)
        shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        distinct = run_start_mask(shingles)
        distinct[offsets[:-1][counts > 0]] = True
        return sizes_to_offsets(distinct)[offsets], shingles[distinct]

    def signatures(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute min-max hash signatures (Ji et al., 2013), indexed by (min or max, permutation, non-empty set)."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        seeds = mix64(
            np.arange(1, self.twin_bands * self.band_rows + 1, dtype=np.uint64)
            * GOLDEN_RATIO
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((2, len(seeds), len(starts)), np.uint32)
        for i, (multiplier, increment) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.add(
                np.multiply(values, multiplier | 1, out=permuted),
                increment,
                out=permuted,
            )
            np.minimum.reduceat(permuted, starts, out=signatures[0, i])
            np.maximum.reduceat(permuted, starts, out=signatures[1, i])
        return signatures

    def buckets(
        self, offsets: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and values of each set's LSH buckets, one per band. Empty sets have no buckets.

        The minimum and maximum of a permutation go to different bands, so that values within a band are independent.
        """
        n_bands = 2 * self.twin_bands
        non_empty = np.diff(offsets) > 0
        rows = self.signatures(offsets, shingles).reshape(
            n_bands, self.band_rows, np.count_nonzero(non_empty)
        )
        buckets = np.arange(n_bands, dtype=np.uint64)[:, None] * GOLDEN_RATIO
        for row in range(self.band_rows):
            buckets = mix64(buckets + rows[:, row])
        return sizes_to_offsets(non_empty * n_bands), buckets.T.ravel().view(np.int64)

    def links(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index pairs from ``left`` x ``right`` whose exact Jaccard similarity meets the threshold."""
        offsets, shingles = self.sets(texts)
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = offsets_to_row_indices(offsets)[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        n_columns = np.count_nonzero(is_run_start[is_shared])

        intersection = np.zeros((len(left), len(right)))
        for start in range(0, n_columns, _MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            incidence = np.zeros(
                (len(texts), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersection += incidence[left] @ incidence[right].T
        sizes = np.diff(offsets)
        union = sizes[left, None] + sizes[right] - intersection
        left_indices, right_indices = np.nonzero(
            (intersection > 0) & (100 * intersection >= self.percent * union)
        )
        return left[left_indices], right[right_indices]
