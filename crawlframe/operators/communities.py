"""Community detection in a weighted graph using the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the largest modularity gain. Once modularity stops improving, each
community is contracted into one node and the process repeats on the smaller graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.graph import Graph, relabel_endpoints
from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

# Nodes update synchronously, so two neighbours could oscillate forever. All moves to a heavier community are applied,
# but only this percentage of moves to a lighter one. After a sweep with no gain, the two directions alternate.
_DOWNHILL_PERCENT = 40

# Early stopping: the number of sweeps without improvement after which the best assignment so far is returned.
_PATIENCE = 4


def louvain(graph: Graph, resolution: float = 1.0, min_gain: float = 0.01) -> DataFrame:
    """Assign a numeric ``community`` to every ``id`` of a graph whose links have a ``weight``; null for isolated nodes.

    A higher ``resolution`` gives smaller communities. The search stops when the estimated modularity gain of all moves
    combined is below ``min_gain``. Randomness comes only from hashing the IDs, so the result is deterministic.
    """
    assignments = graph.nodes.withColumnRenamed("node", "community")
    links = graph.links
    (total_weight,) = links.agg(F.sum("weight")).first()
    gain = min_gain
    while total_weight and gain >= min_gain:
        moves, gain = _run_local_moving(
            links, graph.size, total_weight, resolution, min_gain
        )
        moves = broadcast_if_small(moves, graph.size)
        assignments = lookup(
            assignments.withColumnRenamed("community", "node"), moves, ["node"]
        ).drop("node")
        contracted = checkpoint(
            relabel_endpoints(links, moves)
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        if links is not graph.links:
            release_checkpoints(links)
        links = contracted
    return assignments


def _run_local_moving(
    links: DataFrame,
    max_nodes: int,
    total_weight: float,
    resolution: float,
    min_gain: float,
) -> tuple[DataFrame, float]:
    """Move nodes until modularity stops improving. Return the ``community`` of each ``node`` and the modularity gain."""
    strengths = links.groupBy("node").agg(F.sum("weight").alias("strength"))
    assignments = strengths.select("node", "strength", F.col("node").alias("community"))
    # Modularity of the current assignment (up to a constant), and the estimated gain if no moves conflict.
    metrics = F.struct(
        F.sum("fit") / total_weight,
        2 * F.sum(F.col("best_fit") - F.col("fit")) / total_weight,
    )
    modularities, snapshots = [], []
    for sweep in count():
        best_moves = _find_best_moves(
            links, assignments, max_nodes, resolution / total_weight
        )
        snapshot, (modularity, estimated_gain) = checkpoint_measuring(
            best_moves, metrics
        )
        modularities.append(round(modularity, 9))
        snapshots.append(snapshot)
        best_sweep = modularities.index(max(modularities))
        release_checkpoints(
            *(df for i, df in enumerate(snapshots[:-1]) if i != best_sweep)
        )
        if estimated_gain < min_gain or sweep - best_sweep == _PATIENCE:
            return (
                snapshots[best_sweep].select("node", "community"),
                modularities[best_sweep] - modularities[0],
            )
        is_sampled = F.pmod(F.xxhash64(F.lit(sweep), "node"), 100) < _DOWNHILL_PERCENT
        may_move = (
            F.col("uphill") | is_sampled
            if sweep == best_sweep
            else F.col("uphill") == (sweep % 2 == 0)
        )
        community = F.when(may_move, F.col("best")).otherwise(F.col("community"))
        assignments = snapshot.select("node", "strength", community.alias("community"))


def _find_best_moves(
    links: DataFrame, nodes: DataFrame, max_nodes: int, null_model_scale: float
) -> DataFrame:
    """Add each node's ``fit`` in its current community, its ``best`` community and its ``best_fit`` there.

    Fit is the weight of a node's links into a community minus the weight expected under the null model. A move is
    ``uphill`` if it leads to a heavier community, by total strength.
    """
    neighbour_communities = nodes.select(F.col("node").alias("neighbour"), "community")
    outgoing = lookup(
        links.filter(F.col("node") != F.col("neighbour")),
        broadcast_if_small(neighbour_communities, max_nodes),
        ["neighbour"],
    )
    candidates = (
        outgoing.select("node", "community", "weight")
        .union(nodes.select("node", "community", F.lit(0)))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    community_totals = nodes.groupBy("community").agg(F.sum("strength").alias("total"))
    candidates = lookup(
        candidates, broadcast_if_small(community_totals, max_nodes), ["community"]
    )
    candidates = lookup(
        candidates,
        broadcast_if_small(nodes.withColumnRenamed("community", "own"), max_nodes),
        ["node"],
    )
    is_current = F.col("community") == F.col("own")
    total_excluding_node = F.col("total") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    fit = F.col("weight") - null_model_scale * F.col("strength") * total_excluding_node
    fit_order = F.struct(fit, is_current, "community")
    strength_order = F.struct("total", "community")
    return candidates.groupBy("node", "strength", F.col("own").alias("community")).agg(
        F.max(F.when(is_current, fit)).alias("fit"),
        F.max(fit).alias("best_fit"),
        F.max_by("community", fit_order).alias("best"),
        (
            F.max_by(strength_order, fit_order)
            > F.max(F.when(is_current, strength_order))
        ).alias("uphill"),
    )
