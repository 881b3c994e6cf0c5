"""Near-duplicate detection by min-max hashing, with every edge verified against the full shingle sets.

1. One pass computes a digest of each text's shingle set and one LSH bucket per band. Texts with identical sets are
   connected and reduced to one representative.
2. The most central text of a bucket is its *pivot*. The buckets that share a pivot form its *neighbourhood*.
3. Each pivot is compared with its neighbourhood, which connects a large cluster of near-duplicates in linear time.
4. If a neighbourhood still spans several components, its texts are re-bucketed by their rarest shingles (prefix
   filtering). Pages from the same template differ in those shingles, so they are separated without being compared.
   Prefix buckets also have pivots.
5. If a prefix bucket still spans several components, the texts outside the largest are compared with all the others.

Bucket sizes are not capped and prefix filtering is exact, so no match between two texts that share a band is missed.
Comparisons run in grid cells of bounded size. Each cell emits at most one edge per text, not every matching pair.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.arrays import to_lists
from crawlframe.llm.columns import indices, sanitized_text
from crawlframe.llm.components import find_connected_components, find_local_components
from crawlframe.llm.shingles import SimilarityConfig
from crawlframe.llm.tasks import map_texts
from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.session import eager_shuffle_cleanup
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

# Average number of shingles per side of a cell. Each text adds an overhead of 1,000, which also bounds the text count.
CELL_SHINGLES = 500_000
_SHINGLES_PER_TEXT = 1000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for every row.

    A document is kept if its id is the component id. Texts are split on ASCII whitespace, and only A-Z is lowercased.
    Null texts and texts without words match nothing. Rows that share an id are one document, which can match on any of
    its texts. A row with a null id can't be part of an edge, so it has no component and is kept.
    """

    def compute_sketches(texts: pa.Array) -> list:
        offsets, shingles = similarity.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        return [
            np.diff(offsets),
            digests,
            to_lists(*similarity.buckets(offsets, shingles)),
        ]

    # ``row`` is only a join key for texts. Edges use real ids, so a hash collision adds comparisons but no false edges.
    rows = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        schema = "n_shingles long, digest binary, buckets array<long>"
        sketches = checkpoint(
            map_texts(rows, compute_sketches, schema, ("doc_id", "row"))
        )
        eligible = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        min_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("neighbour"))
        exact_edges = lookup(eligible, min_ids, ["digest"]).select(
            F.col("doc_id").alias("node"), "neighbour"
        )

        members = _build_neighbourhoods(eligible)
        texts = _join_member_texts(rows, members)
        pivot_edges = _confirmed_links(
            _assign_pivot_join_sides(members), texts, similarity, cell_shingles
        )
        components = find_connected_components(exact_edges.union(pivot_edges))

        unresolved = _filter_multi_component_groups(
            members.filter(~_is_pivot()), "pivot", components
        )
        entries = _build_prefix_buckets(
            texts.join(unresolved, "row", "left_semi"), similarity
        )
        release_checkpoints(members)
        for candidates, assign_sides in (
            (entries, _assign_pivot_join_sides),
            (entries.filter(~_is_pivot()), _assign_cross_component_join_sides),
        ):
            remaining = (
                _filter_multi_component_groups(candidates, "bucket", components)
                .drop("bucket")
                .distinct()
            )
            members, n_members = checkpoint_measuring(remaining, F.count("*"))
            if not n_members:
                break
            new_edges, prev_components = (
                _confirmed_links(
                    assign_sides(members), texts, similarity, cell_shingles
                ),
                components,
            )
            components = find_connected_components(new_edges.union(prev_components))
            release_checkpoints(members, prev_components)
        release_checkpoints(members, entries, texts)

    labelled = lookup(sketches, components.toDF("doc_id", "component"), ["doc_id"])
    component = F.coalesce("component", "doc_id")
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Rows are also deduplicated on id (including null) and text."""
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids, (n_duplicate_ids, n_repeated_ids) = checkpoint_measuring(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        F.struct(F.count("*"), F.count_if("kept")),
    )
    keyed = docs.select(
        "doc_id", sanitized_text().alias("text"), F.struct("*").alias("row")
    )
    deduplicated = lookup(
        keyed,
        broadcast_if_small(duplicate_ids, n_duplicate_ids),
        ["doc_id"],
        "left_anti",
    )
    if n_repeated_ids:
        repeated_rows = lookup(
            keyed,
            broadcast_if_small(duplicate_ids.filter("kept"), n_repeated_ids),
            ["doc_id"],
            "left_semi",
        )
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("row.*")


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``pivot``, ``row``, ``doc_id`` and ``n_shingles`` of each neighbourhood's distinct sets, pivot included."""
    distinct_sets = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("row").alias("row"), F.min_by("doc_id", "row").alias("doc_id")
    )
    entries = distinct_sets.select(
        "row", "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    shared = checkpoint(lookup(entries, bucket_sizes, ["bucket"], "inner"))

    # Score texts by total bucket size, since the original that others were copied from is in the largest buckets.
    # The collected list is bounded: a text has at most one bucket per band.
    scores = shared.groupBy("row").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    pivot_candidates = scores.select(
        F.explode("buckets").alias("bucket"), F.struct("company", "row").alias("offer")
    )
    pivots = pivot_candidates.groupBy("bucket").agg(
        F.max("offer")["row"].alias("pivot")
    )
    members = checkpoint(
        lookup(shared, pivots, ["bucket"])
        .select("pivot", "row", "doc_id", "n_shingles")
        .distinct()
    )
    release_checkpoints(shared)
    return members


def _join_member_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    member_keys, n_keys = checkpoint_measuring(
        members.select("row").distinct(), F.count("*")
    )
    texts = checkpoint(
        rows.join(
            broadcast_if_small(member_keys, n_keys), "row", "left_semi"
        ).distinct()
    )
    release_checkpoints(member_keys)
    return texts


def _build_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a ``bucket`` for each shingle that could be the rarest one shared by a matching pair.

    This is prefix filtering (Xiao et al., 2008). The pair can only overlap in that shingle and more frequent ones, so
    their number bounds the size of either text's match. A bucket's ``pivot`` is its smallest text that can match a text
    of equal size, which holds for the smaller text of any matching pair. A text is therefore pruned from the bucket if
    even the pivot exceeds its size bound.
    """

    def extract_shingles(batch: pa.Array) -> list:
        offsets, shingles = similarity.sets(batch)
        return [np.diff(offsets), to_lists(offsets, shingles.view(np.int64))]

    shingle_sets = map_texts(
        texts,
        extract_shingles,
        "n_shingles long, buckets array<long>",
        ("row", "doc_id"),
    )
    postings = checkpoint(
        shingle_sets.select(
            "row", "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
    )
    shared = lookup(
        postings,
        postings.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
        "inner",
    )
    overlap = (
        F.row_number()
        .over(Window.partitionBy("row", "doc_id").orderBy(F.desc("count"), "bucket"))
        .cast("long")
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    bounded = shared.withColumn(
        "largest_partner", F.floor(overlap * (100 + percent) / percent) - size
    )
    prefixes = checkpoint(
        bounded.filter(100 * F.col("largest_partner") >= percent * size)
    )

    pivots = (
        prefixes.filter(F.col("largest_partner") >= size)
        .groupBy("bucket")
        .agg(F.min(F.struct(size, "row")))
    )
    candidates = lookup(prefixes, pivots.toDF("bucket", "pivot"), ["bucket"], "inner")
    candidates = candidates.filter(
        F.col("largest_partner") >= F.col("pivot.n_shingles")
    )
    entries = checkpoint(
        candidates.select(
            "bucket", F.col("pivot.row").alias("pivot"), "row", "doc_id", size
        )
    )
    release_checkpoints(postings, prefixes)
    return entries


def _filter_multi_component_groups(
    members: DataFrame, group_col: str, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span more than one component, labelled with their ``component``."""
    labelled = lookup(members, components.toDF("doc_id", "component"), ["doc_id"])
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    groups = labelled.groupBy(group_col).agg(
        (F.min("component") < F.max("component")).alias("is_divided")
    )
    return lookup(labelled, groups.filter("is_divided"), [group_col], "left_semi")


def _is_pivot() -> Column:
    return F.col("row") == F.col("pivot")


def _assign_pivot_join_sides(members: DataFrame) -> DataFrame:
    return members.select(
        "pivot",
        "row",
        "n_shingles",
        _is_pivot().alias("left"),
        (~_is_pivot()).alias("right"),
    )


def _assign_cross_component_join_sides(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("pivot", "component").count()
    largest = sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    sides = (F.col("component") != F.col("largest")).alias("left"), F.lit(True).alias(
        "right"
    )
    return lookup(members, largest, ["pivot"]).select(
        "pivot", "row", "n_shingles", *sides
    )


def _confirmed_links(
    sides: DataFrame, texts: DataFrame, similarity: SimilarityConfig, cell_shingles: int
) -> DataFrame:
    """Compare each neighbourhood's ``left`` and ``right`` texts, and return edges that span the matching pairs.

    Each side is salted into blocks according to its shingle count, and each pair of blocks is compared in its own cell.
    """

    def count_blocks(side: str) -> Column:
        weight = F.sum(F.when(F.col(side), F.col("n_shingles") + _SHINGLES_PER_TEXT))
        return F.ceil(weight / cell_shingles).cast("int").alias(f"{side}_blocks")

    def block_id(side: str) -> Column:
        return F.when(F.col(side), F.pmod(F.hash("row"), F.col(f"{side}_blocks")))

    def cell_key(left: Column, right: Column) -> Column:
        return F.when(
            left.isNotNull() & right.isNotNull(),
            F.struct(left.alias("left"), right.alias("right")),
        )

    def compare_cell(cell: pa.Table) -> pa.Table:
        left, right = (np.flatnonzero(cell[side]) for side in ("left", "right"))
        roots = find_local_components(
            len(cell), *similarity.links(cell["text"].combine_chunks(), left, right)
        )
        ids = cell["doc_id"].to_numpy()
        return pa.table({"node": ids, "neighbour": ids[roots]}).filter(
            ids != ids[roots]
        )

    other_left_blocks = F.filter(
        indices(F.col("left_blocks")), lambda block: ~block.eqNullSafe(block_id("left"))
    )
    cells = F.concat(
        F.transform(
            indices(F.col("right_blocks")),
            lambda block: cell_key(block_id("left"), block),
        ),
        F.transform(
            other_left_blocks, lambda block: cell_key(block, block_id("right"))
        ),
    )
    with_blocks = lookup(
        sides,
        sides.groupBy("pivot").agg(count_blocks("left"), count_blocks("right")),
        ["pivot"],
    )
    replicated = with_blocks.join(texts, "row").withColumn(
        "cell", F.explode(F.array_compact(cells))
    )
    side_flags = [
        block_id(side).eqNullSafe(F.col("cell")[side]).alias(side)
        for side in ("left", "right")
    ]
    # An explicit partition count stops AQE from coalescing cells that are small but expensive to compare.
    n_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = replicated.select(
        "pivot", "cell", "doc_id", "text", *side_flags
    ).repartition(n_partitions, "pivot", "cell")
    return partitioned.groupBy("pivot", "cell").applyInArrow(
        compare_cell, "node long, neighbour long"
    )
