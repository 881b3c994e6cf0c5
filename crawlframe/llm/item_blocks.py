"""Store benchmark or query items in size-bounded block files, which corpus scan tasks memory-map one at a time.

Executors write the files, so items are never collected to the driver and the item set can be of any size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.array_files import mapped_arrays, save_arrays
from crawlframe.llm.arrays import NOT_ALPHANUMERIC, TokenizedTexts
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.suffix_array import SENTINEL, build_suffix_array
from crawlframe.operators.ordering import running_total
from crawlframe.sources.folders import qualify_uri, scratch_folder

BLOCK_BYTES = 1 << 22

# Fixed overhead added to each item's size, which bounds the number of items per block.
_ITEM_BYTES = 64


class ItemBlock(NamedTuple):
    """A block of tokenized items, sorted by id (as a string, nulls last) and then by text.

    Item ``i`` spans ``tokens[offsets[i]:offsets[i + 1]]`` and ends with a sentinel. Every other token is a 1-based
    index into ``vocabulary``. ``suffixes`` is the suffix array of the tokens, or empty if it was not requested.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray
    suffixes: np.ndarray


class StoredBlock(NamedTuple):
    """Metadata for a block file: its URI, text size in bytes and vocabulary size."""

    uri: str
    size: int
    words: int

    def load(self) -> ItemBlock:
        """Load the block as views of its file, which stays memory-mapped while the views are in use."""
        with mapped_arrays(self.uri) as arrays:
            return ItemBlock(**arrays)


def store_items(
    items: DataFrame, block_bytes: int = BLOCK_BYTES, with_suffixes: bool = False
) -> list[StoredBlock]:
    """Deduplicate items on ``item_id`` and ``text`` and write them to sorted blocks, kept until the application ends.

    A block exceeds ``block_bytes`` by at most one item. Words are runs of ASCII alphanumerics and characters from
    other scripts, with A-Z lowercased.
    """
    output_dir = qualify_uri(items.sparkSession, scratch_folder(items.sparkSession))

    def write_block(rows: pa.Table) -> pa.Table:
        rows, block_id = rows.sort_by("upto"), rows["block"][0].as_py()
        tokenized = TokenizedTexts(rows["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = tokenized.spellings().dictionary_encode()
        offsets, tokens = tokenized.spaced(encoded.indices.to_numpy() + 1, 1, SENTINEL)
        suffixes = build_suffix_array(tokens) if with_suffixes else tokens[:0]
        block = ItemBlock(
            rows["item_id"].combine_chunks(),
            encoded.dictionary,
            offsets,
            tokens,
            suffixes,
        )
        save_arrays(block._asdict(), f"{output_dir}/{block_id}.arrow")
        return pa.table(
            {
                "block": [block_id],
                "size": [rows["text"].nbytes],
                "words": [len(block.vocabulary)],
            }
        )

    distinct_items = items.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_size = F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES
    with_offsets = running_total(
        distinct_items, [], [F.asc_nulls_last("item_id"), "text"], item_size, "upto"
    )
    blocks = with_offsets.withColumn(
        "block", F.floor((F.col("upto") - item_size) / block_bytes)
    ).groupBy("block")
    block_metadata = sorted(
        blocks.applyInArrow(write_block, "block long, size long, words long").collect()
    )
    return [
        StoredBlock(f"{output_dir}/{block_id}.arrow", *stats)
        for block_id, *stats in block_metadata
    ]
