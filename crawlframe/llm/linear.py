"""Sparse multinomial logistic regression, trained with FTRL-Proximal and calibrated by temperature scaling."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.arrays import from_lists, offsets_to_row_indices, to_lists
from crawlframe.llm.tasks import map_texts, share
from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints

_TEMPERATURES = np.geomspace(1 / 16, 16, 201)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has the distinct ``features`` and their ``values`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix of shape (features, classes)."""
        row_ids = offsets_to_row_indices(self.offsets)
        n_rows = len(self.offsets) - 1
        return np.stack(
            [
                np.bincount(row_ids, column[self.features] * self.values, n_rows)
                for column in weights.T
            ],
            1,
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters (McMahan et al., 2013). ``l1`` and ``l2`` define the elastic-net penalty."""

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int = 3
    rows_per_task: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> None:
        """Update ``z`` and ``n`` in place, one example at a time."""
        for start, end, label in zip(rows.offsets, rows.offsets[1:], labels):
            features = rows.features[start:end]
            values = rows.values[start:end]
            old_z = z.take(features, 0)
            old_n = n.take(features, 0)
            weights = self.weights(old_z, old_n)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n[features] = new_n = old_n + gradient**2
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def fit_softmax(
    examples: DataFrame,
    featurise: Callable[[pa.Array], SparseRows],
    shape: tuple[int, int],
    ftrl: FtrlParams,
) -> np.ndarray:
    """Fit a (features, classes) weight matrix on a bounded sample of distinct examples with ``text`` and ``label``.

    Uses iterative parameter mixing: in each epoch, every task trains on its own shard from the same initial state, and
    the updates are averaged. Sharding and ordering are hash-based, so the result doesn't depend on input partitioning.
    Texts are featurised once, before the shuffle. Only the features are shuffled, with their values as float32.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        rows = featurise(texts)
        return [
            to_lists(rows.offsets, rows.features),
            to_lists(rows.offsets, rows.values),
        ]

    sort_keys = [
        F.xxhash64(F.lit(epoch), "text", "label").alias(f"order_{epoch}")
        for epoch in range(ftrl.epochs)
    ]
    featurised, n_examples = checkpoint_measuring(
        map_texts(
            examples,
            extract_features,
            "features array<long>, values array<float>",
            ["label", *sort_keys],
        ),
        F.count("*"),
    )
    n_tasks = math.ceil(n_examples / ftrl.rows_per_task)
    state = np.zeros((2, *shape), np.float32)
    for epoch in range(ftrl.epochs if n_tasks else 0):
        state += _sum_updates(featurised, ftrl, state, epoch, n_tasks) / n_tasks
    release_checkpoints(featurised)
    return ftrl.weights(*state)


def calibration_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss of the true labels and of all classes per candidate temperature, each summed over rows."""

    def compute_losses(temperature: float) -> tuple[float, float]:
        neg_log_probs = -np.log(softmax(logits / temperature) + 1e-300)
        return neg_log_probs[np.arange(len(labels)), labels].sum(), neg_log_probs.sum()

    return np.array(list(map(compute_losses, _TEMPERATURES)))


def select_temperature(losses: np.ndarray, n_examples: int) -> float:
    """Return the temperature that minimises the loss on ``n_examples`` held-out examples, or 1 if there are none.

    Targets are smoothed as in Platt scaling, so a perfectly classified sample doesn't drive the temperature to zero.
    """
    return (
        float(_TEMPERATURES[np.argmin(losses @ (n_examples, 1))]) if n_examples else 1.0
    )


def _sum_updates(
    featurised: DataFrame, ftrl: FtrlParams, state: np.ndarray, epoch: int, n_tasks: int
) -> np.ndarray:
    broadcast_state = share(featurised.sparkSession, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        for batch in shard.sort_by("order").to_batches():
            (offsets, features), (_, values) = from_lists(
                batch["features"]
            ), from_lists(batch["values"])
            ftrl.learn(
                *local_state,
                SparseRows(offsets, features, values),
                batch["label"].to_numpy(),
            )
        delta = (local_state - broadcast_state.value).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    rows = featurised.select(
        "features", "values", "label", F.col(f"order_{epoch}").alias("order")
    )
    # An explicit partition count stops AQE from coalescing shards that are small but slow to train on.
    # Using twice as many partitions as shards reduces hash collisions between shards.
    partitioned = rows.withColumn("task", F.pmod("order", F.lit(n_tasks))).repartition(
        2 * n_tasks, "task"
    )
    deltas = partitioned.groupBy("task").applyInArrow(
        train_shard, "cell long, change float"
    )
    delta_sums = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_state.destroy()
    return np.bincount(delta_sums["cell"], delta_sums["change"], state.size).reshape(
        state.shape
    )
