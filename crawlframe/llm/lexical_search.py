"""Exact top-k BM25 search over a whole corpus for many query items, without shuffling document text.

The corpus is scanned twice regardless of the number of items: once to compute term statistics and once to search.
Each task tokenizes one group of document shards at a time, then iterates over the item blocks. To search, it builds
small trees over the documents and runs a dual-tree traversal against the block's tree. It tracks each item's top-k
score threshold, so pruning improves as the scan proceeds, and emits only the top hits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.array_files import mapped_arrays, save_arrays
from crawlframe.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    offsets_to_row_indices,
    run_length_encode,
)
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.dual_tree import ItemTree
from crawlframe.llm.item_blocks import BLOCK_BYTES, StoredBlock, store_items
from crawlframe.llm.linear import SparseRows
from crawlframe.llm.tasks import batch_by_size, iter_shards
from crawlframe.operators.ordering import top_per_group
from crawlframe.sources.folders import qualify_uri, scratch_folder

RESULTS_PER_ITEM = 20

# Bytes of tokenized text that a task keeps in memory while iterating over the item blocks.
SHARD_GROUP_BYTES = 1 << 25

# Bytes of text sorted by similarity at a time, before being split into trees.
_SHARD_BYTES = 1 << 22

_HITS_SCHEMA = "block long, item long, item_id string, doc_id long, score long"


class CorpusStatistics(NamedTuple):
    """Counts of non-empty ``documents`` and total ``terms``, and each query term's document frequency (``holders``)."""

    documents: int
    terms: int
    holders: np.ndarray


class _Shard(NamedTuple):
    """A batch of tokenized documents. The terms of document ``i`` are ``spellings[offsets[i]:offsets[i + 1]]``."""

    tie_breakers: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Shard":
        tokenized = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
        ids = batch["doc_id"]
        return cls(
            np.column_stack((ids.is_null(), ids.fill_null(0))),
            tokenized.offsets,
            tokenized.spellings(),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each document in terms, including non-query terms."""
        return np.diff(self.offsets)

    def counts(self, vocabulary: pa.Array) -> SparseRows:
        """Return per-document term frequencies for the terms in ``vocabulary``."""
        return _count_term_frequencies(
            self.offsets,
            pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy(),
        )


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order. Defaults to k1 = 1.2, b = 0.25."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be 0 to 100 percent.")

    def weights(self, stats: CorpusStatistics) -> np.ndarray:
        """Return each term's non-negative inverse document frequency, scaled by 1000 and rounded down."""
        return np.floor(
            1000 * np.log((2 * stats.documents + 2) / (2 * stats.holders + 1))
        ).astype(np.int64)

    def impacts(
        self, term_freqs: SparseRows, doc_lengths: np.ndarray, stats: CorpusStatistics
    ) -> SparseRows:
        """Return length-normalized term frequencies that saturate at one million, more slowly for longer documents."""
        # Use Python integers because document length times document count can overflow 64 bits on a large corpus.
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * stats.documents)
            // stats.terms
        ).astype(np.int64)
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths),
            np.diff(term_freqs.offsets),
        )
        return term_freqs._replace(
            values=10**9
            * term_freqs.values
            // (1000 * term_freqs.values + length_norms)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = RESULTS_PER_ITEM,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    stretch_bytes: int = SHARD_GROUP_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents for each item's ``text``, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII alphanumerics and characters from other scripts, with A-Z lowercased, and are matched as
    exact strings. A score is the sum of weight times impact over the item's terms, including repeats. Only positive
    scores are ranked, so items and documents with null or empty text never appear. Texts are never truncated.

    Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last. Every row of ``docs`` counts as a document,
    including duplicates. Items are deduplicated, and different texts that share an id (even null) are ranked separately.

    A task keeps one item block (``block_bytes``), one shard group (``stretch_bytes``) and eight bytes per item in
    memory. Neither size affects the result. If either input is empty, the result is empty.
    """
    if top_k < 1:
        raise ValueError("An item gets at least one document.")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    blocks = _store_statistics(texts, store_items(items, block_bytes), stretch_bytes)
    hits = _search(
        texts if blocks else texts.limit(0), blocks, scoring, top_k, stretch_bytes
    )
    ranked = top_per_group(
        hits,
        ["block", "item"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        top_k,
        "rank",
    )
    return ranked.select(
        F.col("item_id").cast(items.schema["item_id"].dataType),
        "rank",
        "doc_id",
        "score",
    )


def _store_statistics(
    texts: DataFrame, blocks: list[StoredBlock], stretch_bytes: int
) -> list[tuple[StoredBlock, str]]:
    """Write per-block corpus statistics from the executors and return ``(block, statistics_uri)`` pairs.

    Blocks that share no terms with the corpus are omitted. Counts are pre-aggregated per shard group and block, with
    two extra cells for the corpus totals, so frequent terms do not become hot keys.
    """
    output_dir = qualify_uri(texts.sparkSession, scratch_folder(texts.sparkSession))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_group in _iter_shard_groups(batches, stretch_bytes):
            for block_id, block in enumerate(blocks):
                items = block.load()
                counts = np.zeros(block.words + 2, np.int64)
                for shard in shard_group:
                    counts += np.bincount(
                        shard.counts(items.vocabulary).features, minlength=len(counts)
                    )
                    counts[-2:] += np.count_nonzero(shard.lengths), shard.lengths.sum()
                cells = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "block": np.full(len(cells), block_id),
                        "cell": cells,
                        "count": counts[cells],
                    }
                )

    def write_statistics(rows: pa.Table) -> pa.Table:
        block_id = rows["block"][0].as_py()
        counts = np.zeros(blocks[block_id].words + 2, np.int64)
        counts[rows["cell"].to_numpy()] = rows["count"].to_numpy()
        save_arrays(
            {"holders": counts[:-2], "totals": counts[-2:]},
            f"{output_dir}/{block_id}.arrow",
        )
        return pa.table({"block": [block_id], "is_held": [bool(counts[:-2].any())]})

    partial_counts = (texts if blocks else texts.limit(0)).mapInArrow(
        compute_partial_counts, "block long, cell long, count long"
    )
    total_counts = partial_counts.groupBy("block", "cell").agg(
        F.sum("count").alias("count")
    )
    block_metadata = (
        total_counts.groupBy("block")
        .applyInArrow(write_statistics, "block long, is_held boolean")
        .collect()
    )
    return [
        (blocks[block_id], f"{output_dir}/{block_id}.arrow")
        for block_id, has_match in sorted(block_metadata)
        if has_match
    ]


def _search(
    texts: DataFrame,
    blocks: list[tuple[StoredBlock, str]],
    scoring: Bm25,
    top_k: int,
    stretch_bytes: int,
) -> DataFrame:
    """Return each item's top hits per shard group, pruning scores below the threshold from the task's earlier groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = {}
        for shard_group in _iter_shard_groups(batches, stretch_bytes):
            for block_id, (block, statistics_uri) in enumerate(blocks):
                items = block.load()
                stats = _load_statistics(statistics_uri)
                query_freqs = _count_term_frequencies(items.offsets, items.tokens - 1)
                query_weights = query_freqs._replace(
                    values=query_freqs.values
                    * scoring.weights(stats)[query_freqs.features]
                )
                tree = ItemTree(
                    query_weights,
                    top_k,
                    tie_breakers=2,
                    needed=thresholds.get(block_id),
                )
                for shard in shard_group:
                    impacts = scoring.impacts(
                        shard.counts(items.vocabulary), shard.lengths, stats
                    )
                    tree.meet(impacts, shard.tie_breakers)
                thresholds[block_id] = tree.needed
                item_idx, score, is_null_id, doc_id = tree.best.T
                item_keys = {
                    "block": np.full(len(item_idx), block_id),
                    "item": item_idx,
                    "item_id": items.item_ids.take(item_idx),
                }
                yield pa.record_batch(
                    {
                        **item_keys,
                        "doc_id": pa.array(doc_id, mask=is_null_id > 0),
                        "score": score,
                    }
                )

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)


def _load_statistics(uri: str) -> CorpusStatistics:
    with mapped_arrays(uri) as arrays:
        return CorpusStatistics(*arrays["totals"].tolist(), arrays["holders"])


def _iter_shard_groups(
    batches: Iterable[pa.RecordBatch], stretch_bytes: int
) -> Iterator[list[_Shard]]:
    shards = map(_Shard.of, iter_shards(batches, min(_SHARD_BYTES, stretch_bytes)))
    return batch_by_size(
        shards, lambda shard: sum(array.nbytes for array in shard), stretch_bytes
    )


def _count_term_frequencies(offsets: np.ndarray, term_ids: np.ndarray) -> SparseRows:
    """Count term frequencies per row, ignoring negative term ids."""
    keys, counts = run_length_encode(
        np.sort((offsets_to_row_indices(offsets) << 32 | term_ids)[term_ids >= 0])
    )
    return SparseRows(
        np.searchsorted(keys, np.arange(len(offsets)) << 32), keys & 2**32 - 1, counts
    )
