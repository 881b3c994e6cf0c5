"""Count the trigrams of a corpus and write one trie per shard, in a single pass over the texts.

Counts are pre-aggregated map-side and shuffled as rows of a ``shard`` and a ``packed`` list of ids and counts. Each
shard merges its counts into a staging file. Smoothing also needs cross-shard statistics: the count of a rare next word,
and the totals of a split root and of its contexts. Each shard therefore emits partial counts, which are summed, and
receives the global counts that differ from its local ones. No task holds more than one shard's data at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.array_files import mapped_arrays, save_arrays
from crawlframe.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    pack_rows,
    run_start_mask,
    run_length_encode,
    unpack_rows,
)
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.ngram_layout import ShardLayout
from crawlframe.llm.ngram_trie import (
    GlobalCounts,
    Shard,
    Trie,
    is_rare,
    to_local_ids,
    quantise,
    save_trie,
)
from crawlframe.llm.ngram_vocabulary import (
    TOKENS_PER_COUNT_BATCH,
    Vocabulary,
    hash_tokens,
)
from crawlframe.llm.tasks import batch_by_size, iter_chunks
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints
from crawlframe.sources.folders import (
    qualify_uri,
    remove_scratch_folder,
    scratch_folder,
)

_PACKED_SCHEMA = "shard int, packed binary"
_STAGING_COLUMNS = ("roots", "befores", "words", "counts")
_RECORDS_PER_BATCH = 1 << 15

# Three ids of this bit width are packed into one integer for faster sorting. Wider trigrams are sorted as rows.
_KEY_BITS = 21


def build_tries(
    docs: DataFrame,
    vocabulary: Broadcast,
    n_shards: int,
    tries_uri: str,
    discounts: tuple[float, float],
) -> int:
    """Write ``<shard>.arrow`` for all ``n_shards`` of the broadcast ``Vocabulary``, and return the trigram count."""
    spark = docs.sparkSession
    scratch = scratch_folder(spark)
    staging_uri = qualify_uri(spark, scratch)

    def stage_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in group_by_shard(batches):
            partials = _stage_shard(
                vocabulary.value.layout,
                shard_id,
                rows,
                f"{staging_uri}/{shard_id}.arrow",
            )
            first_ids, last_ids = partials.T[:2].view(np.uint64)
            yield _pack_records(
                np.insert(partials, 5, shard_id, 1),
                mix64(first_ids * GOLDEN_RATIO + last_ids) % n_shards,
            )

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in group_by_shard(batches):
            partials, starts = _group_by_key(
                np.concatenate([unpack_rows(batch["packed"], 6) for batch in rows]), 2
            )
            sums = np.repeat(
                np.add.reduceat(partials[:, 2:5], starts),
                np.diff(starts, append=len(partials)),
                0,
            )
            differs = (sums != partials[:, 2:5]).any(1)
            yield _pack_records(
                np.column_stack((partials[differs, :2], sums[differs])),
                partials[differs, 5],
            )

    def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in group_by_shard(batches):
            sums = np.concatenate([unpack_rows(batch["packed"], 5) for batch in rows])
            with mapped_arrays(f"{staging_uri}/{shard_id}.arrow") as arrays:
                shard = _build_smoothed_shard(
                    vocabulary.value, arrays, GlobalCounts(*sums.T), discounts
                )
            save_trie(shard, f"{tries_uri}/{shard_id}.arrow")
            yield pa.record_batch({"trigrams": [len(shard.trie.third_chances)]})

    def partition_by_shard(df: DataFrame) -> DataFrame:
        # Add an empty row per shard, since even a shard with no data may be queried for an unseen word.
        df = df.union(
            spark.range(0, n_shards, 1, 1).select(F.col("id").cast("int"), F.lit(b""))
        )
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartitionById(n_partitions, "shard").sortWithinPartitions("shard")

    partials = partition_by_shard(_count_trigrams(docs, vocabulary)).mapInArrow(
        stage_shards, _PACKED_SCHEMA
    )
    global_counts = checkpoint(
        partition_by_shard(partials).mapInArrow(sum_partials, _PACKED_SCHEMA)
    )
    ((n_trigrams,),) = (
        partition_by_shard(global_counts)
        .mapInArrow(write_tries, "trigrams long")
        .agg(F.sum("trigrams"))
        .collect()
    )
    release_checkpoints(global_counts)
    remove_scratch_folder(spark, scratch)
    return n_trigrams


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows into ``(shard id, batches)`` pairs. The input must be sorted by ``shard``."""

    def iter_shard_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [
                    *np.flatnonzero(run_start_mask(batch["shard"].to_numpy())),
                    batch.num_rows,
                ]
            ):
                yield batch.slice(start, stop - start)

    return groupby(iter_shard_slices(), lambda batch: batch["shard"][0].as_py())


def _count_trigrams(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Count trigrams map-side, and return records of three ids and a count, packed into rows by shard."""

    def extract_trigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = vocabulary.value.trigrams(*hash_tokens(chunk["text"]))
        keys, is_wide = _pack_keys(ids)
        return keys, np.insert(ids[is_wide], 3, 1, 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in batch_by_size(
            map(extract_trigrams, iter_chunks(batches)),
            _count_records,
            TOKENS_PER_COUNT_BATCH,
        ):
            keys, wide = map(np.concatenate, zip(*buffer))
            buffer.clear()
            keys.sort()
            records = _records(*run_length_encode(keys), _sum_by_key(wide, 3))
            for start in range(0, len(records), _RECORDS_PER_BATCH):
                chunk = records[start : start + _RECORDS_PER_BATCH]
                yield _pack_records(chunk, vocabulary.value.layout.shards(*chunk.T[:3]))

    return docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, _PACKED_SCHEMA
    )


def _stage_shard(
    layout: ShardLayout, shard_id: int, batches: Iterable[pa.RecordBatch], uri: str
) -> np.ndarray:
    """Stage a shard's trigrams using local ids, and return its partial ``GlobalCounts`` as rows."""
    owner = layout.owner(shard_id)
    # A zero-count placeholder ensures that every shard of a split root has the nodes it may be queried for.
    records = _merge_trigram_counts(
        batches,
        np.array([[owner[0], *owner, 0]] if owner else [], np.int64).reshape(-1, 4),
    )
    roots, prev_words, words, counts = records.T
    rare_words, _ = run_length_encode(
        np.sort(records[:, :3][is_rare(records[:, :3], layout.short_ids)])
    )
    columns = [
        _downcast(to_local_ids(ids, layout.short_ids, rare_words))
        for ids in (roots, prev_words, words)
    ]
    save_arrays(
        {
            "rare_words": rare_words,
            **dict(zip(_STAGING_COLUMNS, [*columns, _downcast(counts)])),
        },
        uri,
    )

    rare_idx = np.flatnonzero(is_rare(words, layout.short_ids))
    split_idx = np.flatnonzero(layout.is_split(words))
    partials = [
        (0, words[rare_idx], counts[rare_idx], 0, 0),
        (roots[split_idx], words[split_idx], counts[split_idx], 0, 0),
    ]
    if owner:
        n_followers = (
            0
            if layout.repeats_bigram(shard_id)
            else np.count_nonzero(run_length_encode(np.sort(words))[0])
        )
        partials += [
            (prev_words, roots, 0, counts, counts > 0),
            (0, roots[:1], 0, counts.sum(), n_followers),
        ]
    return _sum_by_key(
        np.concatenate(
            [np.stack(np.broadcast_arrays(*partial), 1) for partial in partials]
        ),
        2,
    )


def _build_smoothed_shard(
    vocabulary: Vocabulary,
    staged: dict[str, np.ndarray],
    global_counts: GlobalCounts,
    discounts: tuple[float, float],
) -> Shard:
    """Build a smoothed shard from its staged arrays and the global counts."""
    n_common = len(vocabulary.counts)
    rare_words = staged["rare_words"]
    roots, prev_words, words, counts = (staged[name] for name in _STAGING_COLUMNS)
    global_counts = GlobalCounts(
        *(to_local_ids(ids, n_common, rare_words) for ids in global_counts[:2]),
        *global_counts[2:],
    )

    # All trigrams of a rare root are in this shard. A rare next word has either all of them here or a global count.
    word_counts = np.maximum(
        *(
            np.bincount(ids, counts, n_common + len(rare_words))
            for ids in (roots, words)
        )
    )
    word_counts[global_counts.lasts[global_counts.firsts == 0]] = global_counts.counts[
        global_counts.firsts == 0
    ]
    word_counts[:n_common] = vocabulary.counts
    unigram_probs = vocabulary.unigrams(word_counts)
    trie = Trie.of(
        np.stack((roots, prev_words, words), dtype=np.int32).T,
        counts,
        unigram_probs,
        discounts,
        global_counts,
    )
    return Shard(
        rare_words,
        _downcast(word_counts[n_common:]),
        quantise(unigram_probs[n_common:]),
        trie,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def _pack_records(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    packed = pack_rows(records.take(order, 0).view(np.uint64), starts)
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "packed": packed.cast(pa.binary()),
        }
    )


def _merge_trigram_counts(
    batches: Iterable[pa.RecordBatch], initial_records: np.ndarray
) -> np.ndarray:
    """Sum a shard's counts into one record per trigram, merging incrementally so duplicates don't fill memory."""

    def split_by_width(
        records: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, is_wide = _pack_keys(records)
        return keys, records[:, 3][~is_wide], records[is_wide]

    keys, counts, wide = split_by_width(initial_records)
    parts = (
        split_by_width(unpack_rows(chunk["packed"], 4))
        for chunk in iter_chunks(batches, column="packed")
    )
    for buffer in batch_by_size(parts, _count_records, TOKENS_PER_COUNT_BATCH):
        keys, counts, wide = (
            np.concatenate(column) for column in zip((keys, counts, wide), *buffer)
        )
        buffer.clear()
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        keys, counts, wide = (
            keys[order[starts]],
            np.add.reduceat(counts[order], starts),
            _sum_by_key(wide, 3),
        )
    return _records(keys, counts, wide)


def _pack_keys(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed key for each row whose three ids fit in one integer, and a mask of the rows that are too wide."""
    is_wide = (ids[:, 0] | ids[:, 1] | ids[:, 2]) >> _KEY_BITS != 0
    return ((ids[:, 0] << _KEY_BITS | ids[:, 1]) << _KEY_BITS | ids[:, 2])[
        ~is_wide
    ], is_wide


def _records(keys: np.ndarray, counts: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Unpack keys and their counts into records, and append the ``wide`` records."""
    records = np.empty((len(keys) + len(wide), 4), np.int64)
    for column in range(3):
        records[: len(keys), column] = (
            keys >> (2 - column) * _KEY_BITS & 2**_KEY_BITS - 1
        )
    records[: len(keys), 3], records[len(keys) :] = counts, wide
    return records


def _group_by_key(records: np.ndarray, key_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by their first ``key_width`` columns, and the start index of each group."""
    records = records.take(np.lexsort(records.T[key_width - 1 :: -1]), 0)
    return records, np.flatnonzero(
        np.any([run_start_mask(column) for column in records.T[:key_width]], 0)
    )


def _sum_by_key(records: np.ndarray, key_width: int) -> np.ndarray:
    records, starts = _group_by_key(records, key_width)
    return np.column_stack(
        (records[starts, :key_width], np.add.reduceat(records[:, key_width:], starts))
    )


def _count_records(keys_and_wide: tuple[np.ndarray, ...]) -> int:
    return len(keys_and_wide[0]) + len(keys_and_wide[-1])
