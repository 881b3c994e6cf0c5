"""Partitioning of an n-gram model's trigrams into shards. The layout doesn't affect scores."""

import numpy as np

from crawlframe.llm.arrays import sizes_to_offsets
from crawlframe.llm.ngram_trie import is_rare


class ShardLayout:
    """Partitions trigrams by root (the middle word) into shards with roughly equal token counts.

    Most roots share a shard. To handle skew, a root that is too frequent is *split* across dedicated shards by the next
    word, which still keeps each bigram in one shard. A *hot* bigram, which is itself too frequent for one shard, is in
    turn split across dedicated shards by the previous word.
    """

    def __init__(
        self,
        counts: np.ndarray,
        n_rare_tokens: int,
        hot_bigrams: np.ndarray,
        tokens_per_shard: int,
    ):
        """``counts`` holds the common words' counts by id. Each row of ``hot_bigrams`` holds two ids and a count."""
        self.short_ids = len(counts)
        self.split_ids = int(np.count_nonzero(counts > tokens_per_shard))
        dedicated_shards = sizes_to_offsets(
            -(-counts[: self.split_ids + 1] // tokens_per_shard)
        )
        shared_shards = (
            dedicated_shards[-1]
            + np.cumsum(counts[self.split_ids + 1 :]) // tokens_per_shard
        )
        self.first_shards = np.concatenate(
            (dedicated_shards, shared_shards), dtype=np.int32
        )
        first_rare_shard = int(self.first_shards[-1]) + 1
        self.rare_shards = range(
            first_rare_shard, first_rare_shard - (-n_rare_tokens // tokens_per_shard)
        )

        roots, words, bigram_counts = np.unique(
            hot_bigrams[self.is_split(hot_bigrams[:, :2]).all(1)], axis=0
        ).T
        self.pair_keys = roots * self.short_ids + words
        self.pair_shards = self.rare_shards.stop + sizes_to_offsets(
            -(-bigram_counts // tokens_per_shard)
        )
        self.size = int(self.pair_shards[-1])

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are split across dedicated shards."""
        return (ids > 0) & (ids <= self.split_ids)

    def shards(
        self, roots: np.ndarray, prev_words: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the shard id of each trigram. Root ids must be nonzero."""
        shard_ids = self.first_shards.take(roots, mode="clip")
        rare_idx = np.flatnonzero(is_rare(roots, self.short_ids))
        shard_ids[rare_idx] = self.rare_shards.start + roots[rare_idx] % len(
            self.rare_shards
        )
        split_idx = np.flatnonzero(self.is_split(roots))
        shard_ids[split_idx] += words[split_idx] % (
            self.first_shards[roots[split_idx] + 1] - shard_ids[split_idx]
        )

        both_split_idx = split_idx[self.is_split(words[split_idx])]
        keys = roots[both_split_idx] * self.short_ids + words[both_split_idx]
        bigram_idx = np.searchsorted(self.pair_keys, keys)
        is_hot = np.searchsorted(self.pair_keys, keys, "right") > bigram_idx
        hot_idx = both_split_idx[is_hot]
        starts = self.pair_shards[bigram_idx[is_hot]]
        shard_ids[hot_idx] = starts + prev_words[hot_idx] % (
            self.pair_shards[bigram_idx[is_hot] + 1] - starts
        )
        return shard_ids

    def owner(self, shard_id: int) -> tuple[int, int] | None:
        """Return ``(root, next word)`` for a hot bigram's shard, ``(root, 0)`` for a split root's, or else ``None``."""
        if shard_id >= self.pair_shards[0]:
            return divmod(
                int(
                    self.pair_keys[
                        np.searchsorted(self.pair_shards, shard_id, "right") - 1
                    ]
                ),
                self.short_ids,
            )
        root = int(np.searchsorted(self.first_shards, np.int32(shard_id), "right")) - 1
        return (root, 0) if root <= self.split_ids else None

    def repeats_bigram(self, shard_id: int) -> bool:
        """Return whether a shard belongs to a hot bigram and isn't that bigram's first shard."""
        return shard_id >= self.pair_shards[0] and shard_id not in self.pair_shards
