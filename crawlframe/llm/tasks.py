"""Helpers for running vectorised Python over texts in small chunks, within their input partitions."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.llm.columns import sanitized_text

# Intermediate arrays take tens of bytes per character, so a chunk of this size roughly fits in the CPU cache.
CHUNK_BYTES = 1 << 19

# Fixed overhead added to each row's size, which bounds the number of rows in a chunk.
_ROW_BYTES = 128


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks with about ``chunk_bytes`` bytes in ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def batch_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches like ``iter_chunks``, but also merge small ones to amortise per-shard overhead."""

    def estimate_size(chunk: pa.RecordBatch) -> int:
        return chunk["text"].nbytes + _ROW_BYTES * len(chunk)

    for chunks in batch_by_size(
        iter_chunks(batches, min(CHUNK_BYTES, shard_bytes)), estimate_size, shard_bytes
    ):
        yield from pa.Table.from_batches(chunks).combine_chunks().to_batches()


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to chunks of texts, returning ``keep_cols`` and the output columns in ``schema`` per row."""
    input_df = docs.select(*keep_cols, sanitized_text().alias("text"))
    output_schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:-1], *map_fn(chunk["text"])], schema=arrow_schema
            )

    return input_df.mapInArrow(map_partition, output_schema)


def count_cells(
    df: DataFrame,
    index_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count how often ``index_fn`` yields each index in ``range(num_bins)``, across all rows.

    Each task pre-aggregates its counts, so at most ``num_bins`` rows are emitted per task or collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for indices in index_fn(batches):
            np.add.at(counts, indices, 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "count": counts[nonzero_bins]})

    partial_counts = df.mapInArrow(count_partition, "cell long, count long")
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_bins, np.int64)
    totals[merged_counts["cell"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def count_text_cells(
    docs: DataFrame, index_fn: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Run ``count_cells`` with a function that maps a chunk of texts to bin indices."""
    texts = docs.select(sanitized_text().alias("text"))
    return count_cells(
        texts,
        lambda batches: (index_fn(chunk["text"]) for chunk in iter_chunks(batches)),
        num_bins,
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_ByValuePickle(value))


class _ByValuePickle:
    """Unpickles as the wrapped value. A plain broadcast pickles classes by reference, and executors may lack them."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
