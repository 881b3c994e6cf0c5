"""Multinomial logistic regression. Training state is stored in a DataFrame; the model holds only nonzero weights."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.arrays import offsets_to_row_indices
from crawlframe.llm.linear import (
    FtrlParams,
    SparseRows,
    select_temperature,
    calibration_losses,
)
from crawlframe.llm.tasks import iter_chunks, share
from crawlframe.operators.ordering import top_per_group
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints

# Maximum nonzero weights per class, which bounds the model size. Acts like raising a class's L1 penalty until it fits.
WEIGHTS_PER_CLASS = 1 << 15

Featuriser = Callable[[pa.Array], SparseRows]


class SparseWeights(NamedTuple):
    """Sparse weight matrix with one row per class and ``width`` feature columns."""

    width: int
    by_class: SparseRows

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the logit of each row for each class."""
        row_indices, (offsets, features, values) = (
            offsets_to_row_indices(rows.offsets),
            self.by_class,
        )
        logits = np.empty((len(rows.offsets) - 1, len(offsets) - 1))
        for label, (start, end) in enumerate(pairwise(offsets)):
            class_weights = np.zeros(self.width, np.float32)
            class_weights[features[start:end]] = values[start:end]
            logits[:, label] = np.bincount(
                row_indices, class_weights[rows.features] * rows.values, len(logits)
            )
        return logits


class _SparseFtrlState(NamedTuple):
    """FTRL accumulators ``z`` and ``n`` for a subset of (label, feature) pairs, sorted by label and feature."""

    label: np.ndarray
    feature: np.ndarray
    z: np.ndarray
    n: np.ndarray


def fit_sparse_softmax(
    examples: DataFrame,
    featurise: Featuriser,
    shape: tuple[int, int],
    ftrl: FtrlParams,
    weights_per_class: int = WEIGHTS_PER_CLASS,
) -> SparseWeights:
    """Fit a model of ``shape`` (features, classes) to a bounded sample of distinct ``text`` and ``label`` pairs.

    Uses iterative parameter mixing: in each epoch, every task trains on its shard of the examples, starting from the
    active (nonzero) weights, and emits updates for those and any newly active ones. Each update is averaged over only
    the tasks that emit it, so a rare class isn't diluted by tasks that saw none of its examples. Sharding and ordering
    are hash-based, so the result doesn't depend on the input partitioning.
    """
    num_tasks = math.ceil(examples.count() / ftrl.rows_per_task)
    state = None
    active = _SparseFtrlState(
        *np.empty((2, 0), np.int32), *np.empty((2, 0), np.float32)
    )
    for epoch in range(ftrl.epochs if num_tasks else 0):
        active_bc = share(examples.sparkSession, active)
        prev_state = state
        updates = _average_updates(
            examples, featurise, shape, ftrl, active_bc, epoch, num_tasks
        )
        grouped = (updates.union(prev_state) if epoch else updates).groupBy(
            "label", "feature"
        )
        state = checkpoint(
            grouped.agg(*(F.sum(name).cast("float").alias(name) for name in "zn"))
        )
        active_bc.destroy()
        if epoch:
            release_checkpoints(prev_state)
        order_by = F.abs("z").desc(), "feature"
        top_k = top_per_group(
            state.filter(F.abs("z") > ftrl.l1), ["label"], order_by, weights_per_class
        ).drop("place")
        columns = (
            top_k.toArrow()
            .sort_by([("label", "ascending"), ("feature", "ascending")])
            .columns
        )
        active = _SparseFtrlState(*(column.to_numpy() for column in columns))
    offsets = np.searchsorted(active.label, np.arange(shape[1] + 1))
    return SparseWeights(
        shape[0], SparseRows(offsets, active.feature, ftrl.weights(active.z, active.n))
    )


def calibrate(holdout: DataFrame, logits_fn: Callable[[pa.Array], np.ndarray]) -> float:
    """Find the temperature that best predicts each holdout ``text``'s ``label``. Only summed losses are collected."""

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            losses = calibration_losses(
                logits_fn(chunk["text"]), chunk["label"].to_numpy()
            ).ravel()
            yield pa.record_batch({"cell": np.arange(len(losses)), "loss": losses})

    sums = sorted(
        holdout.mapInArrow(compute_losses, "cell long, loss double")
        .groupBy("cell")
        .sum("loss")
        .collect()
    )
    return select_temperature(
        np.reshape([loss for _, loss in sums], (-1, 2)), holdout.count()
    )


def _average_updates(
    examples: DataFrame,
    featurise: Featuriser,
    shape: tuple[int, int],
    ftrl: FtrlParams,
    active_bc: Broadcast,
    epoch: int,
    num_tasks: int,
) -> DataFrame:
    def train_shard(shard: pa.Table) -> pa.Table:
        initial, (z, n) = active_bc.value, np.zeros((2, *shape), np.float32)
        active_indices = initial.feature, initial.label
        z[active_indices], n[active_indices] = initial.z, initial.n
        for chunk in iter_chunks(shard.sort_by("order").to_batches()):
            ftrl.learn(z, n, featurise(chunk["text"]), chunk["label"].to_numpy())
        should_emit = (z > ftrl.l1) | (z < -ftrl.l1)
        z[active_indices] -= initial.z
        n[active_indices] -= initial.n
        should_emit[active_indices] = z[active_indices] != 0
        features, labels = np.array(np.nonzero(should_emit), np.int32)
        return pa.table(
            _SparseFtrlState(labels, features, z[should_emit], n[should_emit])._asdict()
        )

    hashed = examples.select(
        "text", "label", F.xxhash64(F.lit(epoch), "text", "label").alias("order")
    )
    # An explicit partition count stops Spark from coalescing shards that are small in bytes but expensive to train on.
    shards = hashed.withColumn(
        "share", F.pmod("order", F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "share")
    updates = shards.groupBy("share").applyInArrow(
        train_shard, "label int, feature int, z float, n float"
    )
    return updates.groupBy("label", "feature").agg(
        *(F.avg(name).alias(name) for name in "zn")
    )
