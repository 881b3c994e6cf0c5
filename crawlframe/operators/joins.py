"""Skew-resistant joins that spread hot keys across tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.sources.checkpoints import checkpoint

# Average number of rows per key and side in one ``grid_join`` cell.
CELL_ROWS = 1000

# Broadcast threshold. A table with a few numeric columns takes tens of megabytes at this row count.
BROADCAST_ROWS = 1_000_000

# At this many keys per 64-bit block, the Bloom filter's false positive rate is about one in six.
_KEYS_PER_BLOCK = 16


def is_small(max_rows: int) -> bool:
    """Return whether a narrow numeric table can be broadcast, given a measured upper bound on its row count."""
    return max_rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric table if it ``is_small``; otherwise leave it to be shuffled."""
    return F.broadcast(df) if is_small(max_rows) else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has one row per key.

    Null keys match each other. Spark broadcasts ``lookup_df`` if its measured size is small, and otherwise splits
    skewed partitions of ``df`` across tasks. Skew handling requires both sides to come directly from a shuffle, which
    isn't the case for a table just aggregated on the join keys. The null-safe comparison gives each side its own
    shuffle, so skew handling applies regardless of the upstream plan.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Uses a Bloom filter capped at ``BROADCAST_ROWS`` 64-bit blocks. It allows false positives but no false negatives.
    """
    block = F.pmod(F.xxhash64(key), F.lit(max(BROADCAST_ROWS, 1)))
    # A 64-bit shift uses only the lowest six bits of the shift distance.
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(F.hash(key), 6 * n)
        )
        for n in range(4)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), block == F.col("_block"), "left")
    return joined.withColumn(
        name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_block", "_bits")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, allowing some false positives, to reduce expensive downstream work.

    A Bloom filter is applied map-side. If it is too saturated to be selective, an exact semi join follows.
    """
    candidates = (
        with_bloom_flag(df, keys_df, key, "_possible")
        .filter("_possible")
        .drop("_possible")
    )
    if is_small(-(-keys_df.count() // _KEYS_PER_BLOCK)):
        return candidates
    return lookup(candidates, keys_df.select(key).distinct(), [key], "left_semi")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    cell_rows: int = CELL_ROWS,
    *,
    count_first: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    A key's cost is the product of its row counts on the two sides, which partition sizes don't reflect. Each side of
    a hot key is therefore salted into bands in proportion to its row count, and each pair of bands is joined in its
    own grid cell. Other keys use one cell and aren't replicated. Both inputs are read twice.

    With ``count_first``, the hot keys are checkpointed eagerly. Spark then knows their size and, if they are few,
    avoids shuffling both inputs just to look them up. This suits inputs that are already materialised.
    """
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    is_left = F.col("_is_left")
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if(is_left) / cell_rows).alias("_left_bands"),
            F.ceil(F.count_if(~is_left) / cell_rows).alias("_right_bands"),
        )
        .filter(F.col("_left_bands") * F.col("_right_bands") > 1)
    )
    if count_first:
        hot_keys = checkpoint(hot_keys)
    join_keys = [key, "_left_band", "_right_band"]
    # An explicit partition count stops Spark from coalescing cells whose input is small but whose join is large.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        this_bands, other_bands = (
            F.coalesce(f"_{side}_bands", F.lit(1)) for side in (this_side, other_side)
        )
        salted = lookup(df, hot_keys, [key]).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), this_bands).alias(f"_{this_side}_band"),
            F.explode(F.sequence(F.lit(0), other_bands - 1)).alias(
                f"_{other_side}_band"
            ),
        )
        return salted.repartition(num_partitions, *join_keys)

    return (
        salt_and_repartition(left, "left", "right")
        .join(salt_and_repartition(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )
