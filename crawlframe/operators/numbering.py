"""64-bit surrogate keys for strings, so iterative algorithms don't have to shuffle the strings themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.sources.checkpoints import checkpoint_measuring

HASH_BITS = 63


class SurrogateKeyMapper:
    """Assigns a unique key to each distinct value of a single-column DataFrame, which may contain duplicates.

    A value's key is its hash, so keys are computed map-side without a join. Billions of values produce a few
    collisions, which a second hash detects. Those values get negative keys, and only they need a lookup.
    """

    def __init__(self, values: DataFrame, hash_bits: int = HASH_BITS):
        self._hash_bits = hash_bits
        hashed = values.withColumns(self._hashes(values[0]))
        hash_groups = hashed.groupBy("_hash").agg(
            F.sort_array(F.collect_set("_check")).alias("checks")
        )
        collisions = hash_groups.select(
            "_hash", F.explode(F.slice("checks", 2, F.size("checks"))).alias("_check")
        )
        fallback_keys = collisions.withColumn(
            "_own", -1 - F.monotonically_increasing_id()
        )
        self._collided, self._collisions = checkpoint_measuring(
            fallback_keys, F.count("*")
        )

    def add(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the surrogate key of ``value``, which must be among the mapper's input values."""
        hashes = self._hashes(value)
        if not self._collisions:
            return df.withColumn(name, hashes["_hash"])
        joined = lookup(
            df.withColumns(hashes),
            broadcast_if_small(self._collided, self._collisions),
            list(hashes),
        )
        return joined.withColumn(name, F.coalesce("_own", "_hash")).drop(
            "_own", *hashes
        )

    def _hashes(self, value: Column) -> dict[str, Column]:
        primary_hash = F.shiftrightunsigned(F.xxhash64(value), 64 - self._hash_bits)
        return {"_hash": primary_hash, "_check": F.xxhash64(F.hash(value), value)}
