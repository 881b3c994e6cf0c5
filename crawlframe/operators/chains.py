"""Traverse chains of numbered pages, where each page has at most one successor."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import is_small, lookup
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

_VISITS_PER_BATCH = 100_000


def walk_chains(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``page`` on each start's chain once, with its 1-based ``page_no``. Chains may be of any length.

    ``starts`` has the first ``page`` plus columns that identify the start. ``links`` has ``page`` and ``target``.

    Uses pointer doubling: with two joins, each pass doubles both the known prefix of every unfinished chain and the
    jump length. Finished chains are set aside, and pages too close to the end of a chain have no jump, so both tables
    shrink. Once the jump table is small enough to broadcast, each task completes the traversal locally.
    """
    id_cols = starts.drop("page").columns
    jumps, jump_count = checkpoint_measuring(links, F.count("*"))
    visits = starts.select(*id_cols, "page", F.lit(1).alias("page_no"))
    stride = 1
    finished = []

    def deduplicate_visits(df: DataFrame) -> DataFrame:
        return df.groupBy(*id_cols, "page").agg(F.min("page_no").alias("page_no"))

    # Invariant: ``visits`` holds the first ``stride`` pages of every unfinished chain, and jumps span ``stride`` pages.
    while not is_small(jump_count):
        new_visits = lookup(visits, jumps, ["page"], "inner").select(
            *id_cols, "target", F.col("page_no") + stride
        )
        stride *= 2
        is_frontier = F.col("page_no") == stride
        reached, active_count = checkpoint_measuring(
            deduplicate_visits(visits.union(new_visits)), F.count_if(is_frontier)
        )
        if not active_count:
            release_checkpoints(visits, jumps)
            return reduce(DataFrame.union, finished, reached)
        active_chains = reached.filter(is_frontier).select(*id_cols)
        finished.append(
            checkpoint(lookup(reached, active_chains, id_cols, "left_anti"))
        )
        active_visits = checkpoint(lookup(reached, active_chains, id_cols, "left_semi"))
        doubled_jumps = lookup(
            jumps.toDF("page", "via"), jumps.toDF("via", "target"), ["via"], "inner"
        ).drop("via")
        doubled_jumps, jump_count = checkpoint_measuring(doubled_jumps, F.count("*"))
        release_checkpoints(visits, jumps, reached)
        visits, jumps = active_visits, doubled_jumps

    remaining = _follow_jumps(visits, jumps, stride)
    release_checkpoints(jumps)
    return reduce(
        DataFrame.union,
        finished,
        remaining if stride == 1 else deduplicate_visits(remaining),
    )


def _follow_jumps(visits: DataFrame, jumps: DataFrame, stride: int) -> DataFrame:
    """Broadcast the small jump table and extend each visit along it until the chain ends or cycles."""

    def find_jump_indices(pages: np.ndarray, source_pages: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(source_pages, pages)
        return np.where(
            np.searchsorted(source_pages, pages, "right") > indices, indices, -1
        )

    sources, targets = (
        column.to_numpy() for column in jumps.toArrow().sort_by("page").columns
    )
    broadcast = visits.sparkSession.sparkContext.broadcast(
        (sources, targets, find_jump_indices(targets, sources))
    )
    # All but the last ``stride`` pages of a chain have a jump, which bounds the chain length.
    max_jumps = len(sources) // stride + 1

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every task holds the full jump table, so keep it in arrays: lists would use several times the memory.
        source_pages, target_pages, next_indices = broadcast.value
        for batch in batches:
            starts = batch["page"].to_numpy()
            row_indices, pages, steps = [], [], []
            for row_idx, (start, jump_idx) in enumerate(
                zip(starts.tolist(), find_jump_indices(starts, source_pages).tolist())
            ):
                path = {start: 0}
                while (
                    jump_idx >= 0
                    and (page := target_pages.item(jump_idx)) not in path
                    and len(path) <= max_jumps
                ):
                    path[page], jump_idx = len(path), next_indices.item(jump_idx)
                row_indices += [row_idx] * len(path)
                pages += path
                steps += path.values()
                if len(row_indices) >= _VISITS_PER_BATCH or row_idx == len(starts) - 1:
                    *id_arrays, _, page_no = batch.take(row_indices).columns
                    page_no = page_no.to_numpy() + stride * np.array(steps)
                    yield pa.RecordBatch.from_arrays(
                        [*id_arrays, pages, page_no], schema=batch.schema
                    )
                    row_indices, pages, steps = [], [], []

    return visits.mapInArrow(walk_partition, visits.schema)
