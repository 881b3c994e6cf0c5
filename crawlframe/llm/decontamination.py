"""Detect benchmark contamination in a training corpus with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for every
suffix of every benchmark item. Words are compared by value, not by hash. Texts are read once and never shuffled, and
all duplicates of a passage map to a single suffix array range. The benchmark is stored in the shared directory as
blocks, which are matched against each shard one at a time.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.llm.columns import text_hash, total, sanitized_text
from crawlframe.llm.item_blocks import BLOCK_BYTES, StoredBlock, store_items
from crawlframe.llm.shard_matches import match_shard
from crawlframe.llm.tasks import iter_shards
from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.sources.checkpoints import checkpoint_measuring

WINDOW_WORDS = 10

# Each shard is searched for the whole benchmark, so shard size matches benchmark size, clamped to this range in bytes.
_LEAST_SHARD, _LARGEST_SHARD = 1 << 21, 1 << 23

# Number of memory-mapped benchmark blocks that a task caches across shards.
_MAPPED_BLOCKS = 8

_CONTAMINATION_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact word-level overlaps between each document and the benchmark items (``item_id``, ``text``).

    Words are ASCII-lowercased runs of ASCII alphanumerics and non-ASCII characters. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. Positions are zero-based word offsets. Output columns:

    * ``doc_id``, ``text_hash`` and ``n_words``. Rows with the same id (including null) and text are deduplicated.
    * ``spans``: the ranges covered by matching windows. ``n_hit`` is the number of words in them.
    * ``item_ids``: sorted string ids of the items with a matching window. Items with null ids match but are not listed.
    * ``matches``: the longest exact matches that start at a matching window, with the item id and position in the item.
      Ties are broken by item id, then position.

    Null texts have no words, and long texts are not truncated. ``block_bytes`` does not affect the results.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = store_items(benchmark, block_bytes, with_suffixes=True)
    shard_bytes = min(
        max(sum(block.size for block in blocks), _LEAST_SHARD), _LARGEST_SHARD
    )
    texts = docs.select("doc_id", text_hash(), sanitized_text().alias("text"))
    schema = StructType(
        texts.schema.fields[:-1] + StructType.fromDDL(_CONTAMINATION_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_block = lru_cache(_MAPPED_BLOCKS)(StoredBlock.load)
        for shard in iter_shards(batches, shard_bytes):
            match_columns = match_shard(
                shard["text"], [partial(load_block, block) for block in blocks], window
            )
            yield pa.RecordBatch.from_arrays(
                [*shard.columns[:-1], *match_columns], schema=arrow_schema
            )

    n_hit = total(F.transform("spans", lambda span: span["end"] - span["start"]))
    item_ids = F.array_compact(F.array_distinct("item_ids"))
    return (
        texts.mapInArrow(search_partition, schema)
        .distinct()
        .withColumns({"item_ids": item_ids, "n_hit": n_hit})
    )


def find_longest_matches(contamination: DataFrame) -> DataFrame:
    """Return the longest match across shards for each item in ``matches``, breaking ties by ``doc_id`` and position."""
    matches = contamination.select("doc_id", F.inline("matches"))
    best = F.min(
        F.struct((-F.col("length")).alias("shortness"), "doc_id", "start", "item_start")
    ).alias("best")
    item_stats = matches.groupBy("item_id").agg(
        F.count("*").alias("n_matches"), F.max("length").alias("length"), best
    )
    return item_stats.select(
        "item_id", "n_matches", "length", "best.doc_id", "best.start", "best.item_start"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark window, preserving all columns. Rows sharing an id are checked separately."""
    flagged = (
        find_contamination(docs, benchmark, window)
        .where(F.size("matches") > 0)
        .select("doc_id", "text_hash")
    )
    flagged, count = checkpoint_measuring(flagged, F.count("*"))
    keyed_docs = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    return lookup(
        keyed_docs,
        broadcast_if_small(flagged, count),
        ["doc_id", "text_hash"],
        "left_anti",
    ).select("row.*")
