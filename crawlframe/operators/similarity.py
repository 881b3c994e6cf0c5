"""Co-occurrence and similarity of sets stored as distinct (``owner``, ``member``) rows.

Sets are never collected into a single row, so a set may be as large as the table.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import CELL_ROWS, grid_join, lookup
from crawlframe.operators.ordering import with_row_number
from crawlframe.sources.checkpoints import checkpoint

_SIGNATURE_WORDS = 4

# Candidate filters lower the threshold by this much, so floating-point error can't drop a pair exactly at it.
_EPSILON = 1e-9


def cooccurrence(memberships: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Return member pairs ``a`` < ``b`` that have an owner in common, with the number of such owners as ``shared``.

    Every generated pair contributes to a result row. ``memberships`` is read several times.
    """
    left, right = (
        memberships.select("owner", F.col("member").alias(name)) for name in "ab"
    )
    pairs = grid_join(left, right, "owner", cell_rows).filter(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return intersection_size / (size_a + size_b - intersection_size)


def similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` with Jaccard similarity >= ``threshold``, plus ``shared`` and ``jaccard``.

    The result is exact but avoids an all-pairs comparison. With members sorted by ascending frequency, similar sets
    must have overlapping prefixes (prefix and position filters; Xiao et al., 2008), so frequent members rarely generate
    candidates. Bit signatures then prune nearly all false positives before the shuffle (Sandes et al., 2020), and the
    remaining candidates are verified by counting their intersections. The joins use numeric owner and member IDs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sets = checkpoint(
        _with_prefix_filter_stats(
            _rank_members_by_frequency(checkpoint(memberships)), min_size
        )
    )
    lower_bound = threshold - _EPSILON

    def select_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        prefixes = sets.filter(
            F.col("can_link")
            & (F.col("remaining") >= F.col("size") * min_overlap_ratio)
        )
        return prefixes.select(
            "member", F.struct("size", "owner", "remaining", "signature").alias(side)
        )

    small, large = F.col("small"), F.col("large")
    min_overlap = (small["size"] + large["size"]) * (lower_bound / (1 + lower_bound))
    hamming_distance = reduce(
        add,
        (
            F.bit_count(small["signature"][i].bitwiseXOR(large["signature"][i]))
            for i in range(_SIGNATURE_WORDS)
        ),
    )
    sides = select_prefixes(
        "small", 2 * lower_bound / (1 + lower_bound)
    ), select_prefixes("large", lower_bound)
    candidates = checkpoint(
        grid_join(*sides, "member", cell_rows, count_first=True)
        .filter(F.least(small["remaining"], large["remaining"]) >= min_overlap)
        .filter(hamming_distance <= small["size"] + large["size"] - 2 * min_overlap)
        .filter(small < large)
        .select(small["owner"], large["owner"], small["size"], large["size"])
        .toDF("owner", "other", "size", "other_size")
        .distinct()
    )
    members = sets.select("owner", "member")
    expanded = grid_join(candidates, members, "owner", cell_rows, count_first=True)
    intersections = lookup(
        expanded, members.toDF("other", "member"), ["other", "member"], "left_semi"
    ).drop("member")
    # Checkpoint before aggregating, so no task holds both sorted join sides and the counts at once.
    overlaps = (
        checkpoint(intersections)
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    scored = overlaps.withColumn(
        "jaccard", jaccard(F.col("shared"), F.col("size"), F.col("other_size"))
    )
    pairs = checkpoint(scored.filter(F.col("jaccard") >= threshold))
    owner_names = sets.filter(F.col("remaining") == 1).select("owner", "name")
    for side in ("owner", "other"):
        pairs = lookup(pairs, owner_names.toDF(side, f"{side}_name"), [side])
    name_columns = "owner_name", "other_name"
    return pairs.select(
        F.least(*name_columns).alias("a"),
        F.greatest(*name_columns).alias("b"),
        "shared",
        "jaccard",
    )


def _rank_members_by_frequency(memberships: DataFrame) -> DataFrame:
    """Rename ``owner`` to ``name`` and encode ``member`` as an increasing ID, most frequent member first.

    ``can_link`` is true for non-null members that occur in more than one set.
    """
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    can_link = (F.col("member").isNotNull() & (F.col("frequency") > 1)).alias(
        "can_link"
    )
    sorted_members = frequencies.orderBy(F.desc("frequency"), "member")
    ranks = checkpoint(
        sorted_members.select(
            "member", F.monotonically_increasing_id().alias("rank"), can_link
        )
    )
    return (
        lookup(memberships, ranks, ["member"])
        .select("owner", "rank", "can_link")
        .toDF("name", "member", "can_link")
    )


def _with_prefix_filter_stats(ranked: DataFrame, min_size: int) -> DataFrame:
    """Add each set's ``size`` and ``signature``, and ``remaining``, the suffix length including the current member.

    ``owner`` is the set's minimum row ID, or null if its name is null.
    """
    bit = F.pmod(F.hash("member"), 64 * _SIGNATURE_WORDS)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)
    word_masks = (
        F.when(F.floor(bit / 64) == i, mask).otherwise(0)
        for i in range(_SIGNATURE_WORDS)
    )
    words = {f"word_{i}": F.bit_or(word_mask) for i, word_mask in enumerate(word_masks)}
    df = ranked.withColumn(
        "row", F.when(F.col("name").isNotNull(), F.monotonically_increasing_id())
    )
    ordered = with_row_number(
        df,
        ["name"],
        ["member"],
        "remaining",
        owner=F.min("row"),
        size=F.count("*"),
        **words,
    )
    return (
        ordered.filter(F.col("size") >= min_size)
        .withColumn("signature", F.array(*words))
        .drop("row", *words)
    )
