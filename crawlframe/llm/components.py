"""Connected components over integer document ids, using graph contraction within bounded-size partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.arrays import mix64
from crawlframe.operators.graph import relabel_endpoints
from crawlframe.operators.joins import lookup
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

EDGES_PER_TASK = 1_000_000


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each endpoint of the edges (``node``, ``neighbour``) with its smallest reachable id, as ``component``.

    Edges are partitioned round-robin, so high-degree nodes cause no skew. Each task finds its local components, each
    node is merged into its candidate root with the smallest hash, and the contracted graph is solved recursively.
    """
    edges, num_edges = checkpoint_measuring(
        edges.filter(F.col("node") != F.col("neighbour")), F.count("*")
    )
    num_tasks = max(1, math.ceil(num_edges / links_per_task))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.concatenate(
            [
                np.empty((2, 0), np.int64),
                *([b["node"], b["neighbour"]] for b in batches),
            ],
            1,
        )
        # Choosing roots by id would shrink a long path by only one node per round; hashing removes a constant fraction.
        keys = (
            endpoints
            if num_tasks == 1
            else mix64(endpoints.view(np.uint64) + np.uint64(num_edges)).view(np.int64)
        )
        keys, first_idx, local_ids = np.unique(
            keys.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_idx]
        roots = find_local_components(len(first_idx), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "component": nodes[roots], "priority": keys[roots]}
        )

    candidates = edges.repartition(num_tasks).mapInArrow(
        label_partition, "node long, component long, priority long"
    )
    if num_tasks == 1:
        components = checkpoint(candidates.drop("priority"))
        release_checkpoints(edges)
        return components

    root_map = checkpoint(
        candidates.groupBy("node").agg(F.min_by("component", "priority").alias("root"))
    )
    labels = find_connected_components(
        relabel_endpoints(edges, root_map).distinct(), links_per_task
    )
    groups = lookup(root_map, labels.toDF("root", "group"), ["root"]).withColumn(
        "group", F.coalesce("group", "root")
    )
    min_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    components = checkpoint(
        lookup(groups, min_ids, ["group"]).select("node", "component")
    )
    release_checkpoints(edges, root_map, labels)
    return components
