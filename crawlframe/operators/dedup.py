"""Deduplicate to one complete row per key.

These operators are aggregations, so each task partially aggregates before the shuffle and a hot key costs one row per
task. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import with_bloom_flag


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def drop_redelivered(log: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows of a stored log that were delivered more than once with the same ``key``.

    Duplicate keys are found by scanning only the key column. A Bloom filter limits the shuffle to possible duplicates.
    """
    flagged = with_bloom_flag(
        log, log.groupBy(key).count().filter(F.col("count") > 1), key, "_may_repeat"
    )
    deduplicated = flagged.filter("_may_repeat").dropDuplicates([key])
    return flagged.filter("NOT _may_repeat").union(deduplicated).drop("_may_repeat")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_kept")
    )
    return deduplicated.select(
        *(
            name if name in keys else F.col("_kept")[name].alias(name)
            for name in rows.columns
        )
    )
