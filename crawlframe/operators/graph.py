"""Connected components, shortest paths and PageRank on an undirected graph, as iterative joins on numeric node keys."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.operators.numbering import HASH_BITS, SurrogateKeyMapper
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

# Adjacency lists longer than this are split across several rows, and therefore across several tasks.
NEIGHBOURS_PER_ROW = 20_000

_HOPS_PER_CHECKPOINT = 8
_STEPS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class Graph:
    """An undirected graph with ``size`` nodes.

    ``nodes`` maps each ``id`` to a numeric surrogate key, ``node``, so that iterations don't shuffle strings.
    ``links`` has a (``node``, ``neighbour``) row for each direction of every edge, excluding self-loops.
    """

    nodes: DataFrame
    links: DataFrame
    size: int


def build_undirected_graph(edges: DataFrame, hash_bits: int = HASH_BITS) -> Graph:
    """Build a graph from the edges' ``src`` and ``dst``. Other columns, such as a weight, are kept on the links."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    ids, size = checkpoint_measuring(endpoints.distinct(), F.count("*"))
    key_mapper = SurrogateKeyMapper(ids, hash_bits)
    nodes = key_mapper.add(ids, "node", F.col("id"))
    links = edges.filter(F.col("src") != F.col("dst"))
    for endpoint, key_col in (("src", "node"), ("dst", "neighbour")):
        links = key_mapper.add(links, key_col, F.col(endpoint)).drop(endpoint)
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    attribute_cols = links.drop("node", "neighbour").columns
    bidirectional = links.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse)), *attribute_cols
    )
    return Graph(nodes, checkpoint(bidirectional.distinct()), size)


def relabel_endpoints(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel ``node`` and ``neighbour`` using a two-column mapping of old to new node keys."""
    for endpoint in ("node", "neighbour"):
        links = (
            lookup(links, mapping.toDF(endpoint, "_new"), [endpoint])
            .withColumn(endpoint, F.col("_new"))
            .drop("_new")
        )
    return links


def connected_components(graph: Graph) -> DataFrame:
    """Return every ``id`` with its component's smallest ID as ``component`` and the component's size as ``nodes``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes with the same minimum hash within two hops
    are merged. The graph shrinks by a constant factor each round, regardless of its diameter.
    """
    # The remaining node count is bounded by both the initial node count and the link count.
    links, max_nodes = graph.links, graph.size
    mappings = [graph.nodes.withColumnRenamed("node", "merged")]
    while max_nodes > 0:
        # This hash is one-to-one on 64-bit integers, so it can serve as the merged node's key.
        node_hash = F.xxhash64("node")
        neighbour_hash = F.xxhash64("neighbour")
        min_hashes = (
            links.groupBy("node")
            .agg(F.min(F.least(node_hash, neighbour_hash)))
            .toDF("neighbour", "merged")
        )
        messages = lookup(
            links, broadcast_if_small(min_hashes, max_nodes), ["neighbour"]
        )
        mappings.append(
            checkpoint(messages.groupBy("node").agg(F.min("merged").alias("merged")))
        )
        relabelled = relabel_endpoints(
            links, broadcast_if_small(mappings[-1], max_nodes)
        )
        cross_links = relabelled.filter(F.col("node") != F.col("neighbour")).distinct()
        contracted, max_nodes = checkpoint_measuring(
            cross_links, F.least(F.count("*"), F.lit(max_nodes))
        )
        if links is not graph.links:
            release_checkpoints(links)
        links = contracted

    # Unwind the contraction levels. A merged node that is absent from the next level is a complete component.
    groups = None
    for level, mapping in reversed(list(enumerate(mappings))):
        group = F.struct(F.lit(level).alias("level"), "merged")
        if groups is not None:
            mapping = lookup(mapping, groups.toDF("merged", "group"), ["merged"])
            group = F.coalesce("group", group)
        groups = mapping.withColumn("group", group).drop("merged")
    members = checkpoint(groups)
    release_checkpoints(*mappings)
    components = members.groupBy("group").agg(
        F.min("id").alias("component"), F.count("*").alias("nodes")
    )
    return lookup(members, components, ["group"]).drop("group")


def shortest_path_lengths(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return every ``id`` with its distance in ``hops`` from the nearest ``id`` in ``sources``; null if unreachable.

    Runs a breadth-first search with several hops per checkpoint. After each checkpoint the links of fully explored
    nodes are dropped, so a deep search works on a progressively smaller graph.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    hops = F.col("hops")
    # Self-loops carry known distances forward, so each hop references its input only once.
    links = graph.links.select("node", "neighbour").union(
        graph.nodes.select("node", "node")
    )
    frontier = graph.nodes.join(sources, "id", "left_semi").select(
        "node", F.lit(0).alias("hops")
    )
    levels, depth = [frontier], 0
    while True:
        reached = frontier
        for hop in range(depth, depth + _HOPS_PER_CHECKPOINT):
            messages = lookup(links, reached, ["node"], "inner").filter(
                (node == neighbour) | (hops == hop)
            )
            reached = messages.groupBy(neighbour.alias("node")).agg(
                F.min(hops + (node != neighbour).cast("int"))
            )
            reached = reached.toDF("node", "hops")
        reached, max_hops = checkpoint_measuring(reached, F.max("hops"))
        levels.append(reached.filter(hops > depth))
        depth += _HOPS_PER_CHECKPOINT
        if max_hops != depth:
            release_checkpoints(links)
            return graph.nodes.join(
                reduce(DataFrame.union, levels), "node", "left"
            ).select("id", "hops")
        frontier = reached.filter(hops == depth)
        explored = reached.filter(hops < depth).select("node")
        remaining = lookup(links, explored, ["node"], "left_anti")
        prev_links = links
        links = checkpoint(
            lookup(remaining, explored.toDF("neighbour"), ["neighbour"], "left_anti")
        )
        release_checkpoints(prev_links)


def pagerank(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    neighbours_per_row: int = NEIGHBOURS_PER_ROW,
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``id``, with a relative error of at most ``tolerance``.

    Solves ``rank = 1 + damping * received`` and normalises the ranks to sum to 1, which also accounts for isolated
    nodes. Undirected links give that system real eigenvalues, so Chebyshev acceleration applies; it needs about a
    third as many steps as plain iteration.
    """
    if not (0 < damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "The damping must lie strictly between 0 and 1, and the tolerance must be at least 1e-9."
        )
    degrees, max_degree = checkpoint_measuring(
        graph.links.groupBy("node").agg(F.count("*").alias("degree")),
        F.coalesce(F.max("degree"), F.lit(1)),
    )
    num_parts = F.ceil(F.col("degree") / neighbours_per_row)
    # Without high-degree nodes there is one part per node, and omitting it from the join key saves a shuffle per step.
    join_keys = ["node", "part"] if max_degree > neighbours_per_row else ["node"]
    adjacency = checkpoint(
        lookup(graph.links, broadcast_if_small(degrees, graph.size), ["node"])
        .withColumn("part", F.pmod(F.xxhash64("neighbour"), num_parts))
        .groupBy(*join_keys)
        .agg(F.collect_list("neighbour").alias("neighbours"))
    )
    # A rank's relative error is at most this factor times the largest relative residual: after that many steps,
    # damping has attenuated even the contributions to the highest-degree node.
    error_factor = 2 + math.log(max_degree / (1 - damping) ** 2) / -math.log(damping)
    step = _make_pagerank_step(adjacency, join_keys, num_parts, damping)
    ranks = degrees.withColumns(
        {"rank": F.lit(1 / (1 - damping)), "previous": F.lit(0.0), "weight": F.lit(1.0)}
    )
    residual = math.inf
    while residual * error_factor > tolerance:
        prev_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = step(ranks)
        ranks, residual = checkpoint_measuring(ranks, F.zeroifnull(F.max("residual")))
        release_checkpoints(prev_ranks)

    ranked = graph.nodes.join(ranks, "node", "left").select(
        "id", F.coalesce("previous", F.lit(1.0)).alias("rank")
    )
    ranked, total_rank = checkpoint_measuring(ranked, F.sum("rank"))
    release_checkpoints(degrees, adjacency, ranks)
    return ranked.select("id", (F.col("rank") / (total_rank or 1.0)).alias("score"))


def _make_pagerank_step(
    adjacency: DataFrame, join_keys: list[str], num_parts: Column, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a step function that updates each node's ``rank`` and records the ``previous`` rank and its ``residual``.

    Each node sends its state as a message to itself, in the same shuffle as its rank contributions. The acceleration
    ``weight`` is part of that state, so every step runs the same generated code.
    """
    state_cols = ("degree", "rank", "previous", "weight")
    degree, rank, previous, weight = map(F.col, state_cols)
    part_ids = F.explode(F.sequence(F.lit(0), num_parts - 1))
    receivers = F.posexplode(F.concat(F.array("node"), "neighbours")).alias(
        "index", "node"
    )
    is_self_message = F.col("index") == 0
    unaccelerated_rank = (
        1 + damping * F.sum(F.when(~is_self_message, rank / degree))
    ).alias("target")
    state_aggs = [
        F.max(F.when(is_self_message, F.col(name))).alias(name) for name in state_cols
    ]
    updates = {
        "rank": previous + weight * (F.col("target") - previous),
        "previous": rank,
        "weight": 1
        / (1 - damping**2 * F.when(weight == 1, 1 / 2).otherwise(weight / 4)),
        "residual": F.abs(F.col("target") - rank) / F.greatest(rank, F.lit(1.0)),
    }

    def update_ranks(ranks: DataFrame) -> DataFrame:
        messages = (
            ranks.withColumn("part", part_ids)
            .join(adjacency, join_keys)
            .select(*state_cols, receivers)
        )
        return (
            messages.groupBy("node")
            .agg(unaccelerated_rank, *state_aggs)
            .withColumns(updates)
            .drop("target")
        )

    return update_ranks
