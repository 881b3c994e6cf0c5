"""Incremental per-batch storage of embedding moments, so that a refit only reads new vectors."""

import json
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crawlframe.llm.whitening import EMPTY_MOMENTS, Moments, compute_moments
from crawlframe.sources.folders import list_folder

# One row per dimension. The sum is stored as JSON, which round-trips both arbitrary-precision integers and doubles.
_MOMENTS_SCHEMA = pa.schema(
    {
        "dimension": pa.int64(),
        "count": pa.int64(),
        "sum": pa.string(),
        "row": pa.list_(pa.float64()),
    }
)


class MomentStore:
    """A single-writer folder of moments, keyed by batch name. Fit with ``fit_whitening_from_moments(store.total())``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, batch_name: str, df: DataFrame, column: str = "embedding") -> None:
        """Compute and store the moments of a batch's valid vectors, unless a batch of that name is already stored.

        An interrupted call is safe to retry. A batch with no valid vectors doesn't affect the total, and a dimension
        mismatch raises ``ValueError``.
        """
        if not re.fullmatch(r"[^\W_][\w-]*", batch_name):
            raise ValueError(f"A batch needs a plain name, not {batch_name!r}.")
        if self._finished(batch_name):
            return
        moments = compute_moments(df, column)
        next(self._batches(), EMPTY_MOMENTS).require_alike(moments)
        dimensions = range(len(moments.sums))
        columns = (
            dimensions,
            [moments.count] * len(dimensions),
            map(json.dumps, moments.sums),
            moments.covariance,
        )
        table = pa.table(list(map(list, columns)), schema=_MOMENTS_SCHEMA)
        attempt = len(list_folder(self.spark, f"{self.path}/{batch_name}")) + 1
        self.spark.createDataFrame(table).write.parquet(
            f"{self.path}/{batch_name}/attempt-{attempt}"
        )

    def total(self) -> Moments:
        """Merge the moments of all stored batches, reading one matrix at a time."""
        return reduce(Moments.merged, self._batches(), EMPTY_MOMENTS)

    def _batches(self) -> Iterator[Moments]:
        for folder in filter(
            None, map(self._finished, list_folder(self.spark, self.path))
        ):
            table = self.spark.read.parquet(folder).toArrow().sort_by("dimension")
            if len(table):
                sums = tuple(map(json.loads, table["sum"].to_pylist()))
                yield Moments(
                    table["count"][0].as_py(), sums, np.stack(table["row"].to_numpy())
                )

    def _finished(self, batch_name: str) -> str | None:
        """Return the folder of the batch's successful write attempt, or ``None`` if there is none."""
        attempts = (
            f"{self.path}/{batch_name}/{name}"
            for name in list_folder(self.spark, f"{self.path}/{batch_name}")
        )
        return next(
            (
                folder
                for folder in attempts
                if "_SUCCESS" in list_folder(self.spark, folder)
            ),
            None,
        )
