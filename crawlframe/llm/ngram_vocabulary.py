"""Vocabulary of an n-gram model: word counts and the word ids used in the trie.

Every word has its own id. The full word count table grows with the corpus and stays distributed. Tasks receive only
the *common* words, which have compact ids. Every other word is *rare*: its id is its 64-bit hash, and its count is
stored in the shards that contain it. The split between common and rare words does not affect scores.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.arrays import (
    GOLDEN_RATIO,
    TokenizedTexts,
    sizes_to_offsets,
    run_start_mask,
    run_length_encode,
)
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.ngram_layout import ShardLayout
from crawlframe.llm.ngram_trie import quantise
from crawlframe.llm.tasks import batch_by_size, iter_chunks

# Maximum number of most frequent words treated as common, in addition to the end-of-text token.
COMMON_WORDS = 2**21 - 1

# Number of tokens a task pre-aggregates per batch before the shuffle.
TOKENS_PER_COUNT_BATCH = 1 << 21

WORD_COUNTS_SCHEMA = "word long, follower long, count long"

# Minimum count for a batch to report a bigram, and maximum number of hot bigrams that get dedicated shards.
_REPORTED_PAIR_COUNT, _BUSY_PAIRS = 16, 2**20

# Hash of the end-of-text token, which also serves as the context before a text's first word.
_END_TOKEN = 0


def estimate_oov_vocabulary_size(vocab_size: int) -> int:
    """Estimate how many out-of-vocabulary words share the unseen probability mass, given the observed vocabulary size.

    The estimate always far exceeds the number of singletons, so an unseen word is less likely than any observed word.
    """
    return 2**21 + 16 * vocab_size


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and signed 64-bit hashes of each text's tokens: its words, then an end-of-text token."""
    tokenized = TokenizedTexts(texts)
    return tokenized.spaced(tokenized.hashes().view(np.int64), 1, _END_TOKEN)


def count_words(docs: DataFrame) -> DataFrame:
    """Return the hash (``word``) and ``count`` of every distinct token.

    Additional rows with a non-null ``follower`` hold approximate counts of frequent bigrams, used only for shard layout.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_arrays in batch_by_size(
            (hash_tokens(chunk["text"])[1] for chunk in iter_chunks(batches)),
            len,
            TOKENS_PER_COUNT_BATCH,
        ):
            words, counts = run_length_encode(
                np.sort(tokens := np.concatenate(token_arrays))
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "follower": pa.nulls(len(words), pa.int64()),
                    "count": counts,
                }
            )
            yield _count_frequent_bigrams(tokens)

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, WORD_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("word", "follower").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Word statistics and shard ``layout`` needed by every task. Takes at most 80 MB with default settings.

    Common words get ids from 1 in descending order of frequency; all arrays except ``first_ids`` are indexed by id.
    Each unseen word has weight ``unknown``, so unseen words together have the same probability mass as the singletons.
    """

    def __init__(
        self, ngram_counts: DataFrame, tokens_per_shard: int, common_words: int
    ):
        count = F.col("count")
        is_unigram = F.col("follower").isNull()
        word_counts = ngram_counts.filter(is_unigram).select("word", "count")
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word counts.
        count_of_counts = (
            word_counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by("count")
        )
        counts, num_words = (
            column.to_numpy()[::-1] for column in count_of_counts.columns
        )
        self.tokens = int(counts @ num_words)
        self.words = int(num_words.sum())
        oov_weight = int(num_words[counts == 1].sum()) + 1
        self.unknown, self.total_weight = (
            oov_weight / estimate_oov_vocabulary_size(self.words),
            self.tokens + oov_weight,
        )

        max_rare_count = int(counts[np.cumsum(num_words) > common_words].max(initial=0))
        common = word_counts.filter(
            (count > max_rare_count) | (F.col("word") == _END_TOKEN)
        ).toArrow()
        order = np.lexsort((common["word"].to_numpy(), -common["count"].to_numpy()))
        self.hashes, self.counts = (
            np.append(0, common[name].to_numpy()[order]) for name in ("word", "count")
        )
        self.unigram_codes = quantise(self.unigrams(self.counts))

        # Hash table with separate chaining. Each bucket's chain is ordered by descending frequency.
        self.first_ids = np.zeros(1 << common_words.bit_length(), np.int32)
        self.next_ids = np.zeros(len(self.counts), np.int32)
        buckets = self.hashes & len(self.first_ids) - 1
        sorted_ids = np.argsort(buckets[1:], kind="stable") + 1
        is_head = run_start_mask(buckets[sorted_ids])
        self.first_ids[buckets[sorted_ids[is_head]]] = sorted_ids[is_head]
        self.next_ids[sorted_ids[:-1]] = sorted_ids[1:] * ~is_head[1:]

        hot_bigrams = ngram_counts.filter(
            ~is_unigram & (count > max(tokens_per_shard, self.tokens // _BUSY_PAIRS))
        ).toArrow()
        bigram_cols = [
            *(
                self.common_ids(hot_bigrams[name].to_numpy())
                for name in ("word", "follower")
            ),
            hot_bigrams["count"].to_numpy(),
        ]
        self.layout = ShardLayout(
            self.counts,
            self.tokens - int(self.counts.sum()),
            np.stack(bigram_cols, 1),
            tokens_per_shard,
        )

    def unigrams(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        return np.where(counts > 0, counts, self.unknown) / self.total_weight

    def common_ids(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the id of each token, returning 0 for tokens that are not common words."""
        ids = self.first_ids[tokens & len(self.first_ids) - 1].astype(np.int64)
        unresolved = np.flatnonzero(self.hashes[ids] != tokens)
        while len(unresolved := unresolved[ids[unresolved] > 0]):
            ids[unresolved] = self.next_ids[ids[unresolved]]
            unresolved = unresolved[self.hashes[ids[unresolved]] != tokens[unresolved]]
        return ids

    def trigrams(self, offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return one row of ids per token: the previous token (the trie root), the one before it, and the token itself.

        If the model has only common words, any other word is known to be out of vocabulary and gets id 0.
        """
        ids = self.common_ids(tokens)
        if self.layout.rare_shards:
            ids = np.where(ids > 0, ids, tokens)
        trigrams = np.stack((np.roll(ids, 1), np.roll(ids, 2), ids), 1)
        trigrams[offsets[:-1], 1] = trigrams[offsets[:-1], 0]
        return trigrams


def _count_frequent_bigrams(tokens: np.ndarray) -> pa.RecordBatch:
    # Pack each bigram's position into the low bits of its hash, so a plain sort also locates one occurrence per run.
    index_bits = len(tokens).bit_length()
    prev_tokens = np.roll(tokens, 1)
    packed = np.sort(
        (prev_tokens * GOLDEN_RATIO.view(np.int64) + tokens) >> index_bits << index_bits
        | np.arange(len(tokens))
    )
    _, counts = run_length_encode(packed >> index_bits)
    is_frequent = counts >= _REPORTED_PAIR_COUNT
    positions = packed[sizes_to_offsets(counts)[:-1][is_frequent]] & 2**index_bits - 1
    return pa.record_batch(
        {
            "word": prev_tokens[positions],
            "follower": tokens[positions],
            "count": counts[is_frequent],
        }
    )
