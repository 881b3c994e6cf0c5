"""Column distributions: frequencies, exact medians, histograms, quantile and frequency sketches, and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.operators.ordering import top_n_rows, running_total, top_per_group
from crawlframe.sources.checkpoints import checkpoint

# Sketches are first merged into this many groups, so no single task has to merge the sketches of all input splits.
_MERGE_GROUPS = 256


def value_counts(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``count`` and ``first_seen`` (minimum ``order_by``) for each distinct value of ``columns``."""
    return df.groupBy(*columns).agg(
        F.count("*").alias("count"), F.min(F.struct(*order_by)).alias("first_seen")
    )


def frequency_desc() -> list[Column]:
    """Return the sort order for ``value_counts``: descending count, with ties broken by first occurrence."""
    return [F.desc("count"), F.asc("first_seen")]


def collect_top_values(df: DataFrame, column: str, n: int) -> list:
    """Collect the ``n`` most frequent values, ordered by descending count and then ascending value."""
    return [
        row[0]
        for row in top_n_rows(
            df.groupBy(column).count(), [F.desc("count"), column], n
        ).collect()
    ]


def describe_by(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return ``count``, ``min``, ``max``, ``mean`` and the exact ``median`` of a column's non-null values per group.

    Spark's built-in median holds a group's values in one task's memory. This instead counts each distinct value,
    computes a distributed running total of the counts, and selects the one or two middle values.
    """
    value = F.col(column)
    frequency = F.col("times")
    cumulative = F.col("upto")
    count = F.col("count")
    frequencies = df.groupBy(*group_by, column).agg(F.count(column).alias("times"))
    running_counts = running_total(frequencies, group_by, [column], frequency, "upto")
    totals = running_counts.groupBy(*group_by).agg(F.sum(frequency).alias("count"))
    is_middle_value = ((cumulative - frequency) * 2 <= count) & (
        cumulative * 2 >= count
    )
    return (
        lookup(running_counts, totals, group_by)
        .groupBy(*group_by, "count")
        .agg(
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.try_divide(F.sum(value * frequency), count).alias("mean"),
            F.avg(F.when(is_middle_value, value)).alias("median"),
        )
    )


def histogram(
    df: DataFrame, column: str, bins: int, bounds: tuple | None = None
) -> DataFrame:
    """Return ``bin``, ``lo``, ``hi`` and ``count`` for equal-width bins over the range of a column.

    Empty bins are kept and the last bin includes the maximum. For a constant column, the range extends 0.5 on each
    side. If the minimum and maximum are already known, pass them as ``bounds`` to save a scan.
    """
    values = df.select(column).filter(F.col(column).isNotNull())
    minimum, maximum = bounds or values.agg(F.min(column), F.max(column)).first()
    low, high = (
        (minimum, maximum)
        if minimum != maximum
        else ((minimum or 0.0) - 0.5, (minimum or 0.0) + 0.5)
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, float(high)).otherwise(
            low + index * (high - low) / bins
        )

    bin_number = F.least(
        1 + F.floor(F.try_divide(bins * (F.col(column) - low), F.lit(high - low))),
        F.lit(bins),
    )
    all_bins = df.sparkSession.range(
        1, 1 if minimum is None else bins + 1, numPartitions=1
    )
    bin_df = values.select(bin_number.alias("bin"), F.lit(1).alias("count")).union(
        all_bins.withColumn("count", F.lit(0))
    )
    counts = bin_df.groupBy(F.col("bin").cast("int").alias("bin")).agg(
        F.sum("count").alias("count")
    )
    return counts.select(
        "bin",
        bin_edge(F.col("bin") - 1).alias("lo"),
        bin_edge(F.col("bin")).alias("hi"),
        "count",
    )


def approximate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Return the group's ``count`` and quantile for each ``pct``, with rank error <= ``relative_error * count``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = df.groupBy(*group_by).agg(
        F.count(column).alias("count"),
        F.percentile_approx(column, probabilities, int(1 / relative_error)).alias(
            "quantiles"
        ),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return quantiles.select(
        *group_by, "count", F.explode(by_percentile).alias("pct", column)
    )


def frequent_values(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return the values that occur in at least a ``min_support`` fraction of rows, with an approximate ``count``.

    Counts are accurate to within ``error`` times the row count. Each task keeps one frequent-items sketch whose size
    depends only on ``error``. Values that fall short of ``min_support`` by less than ``error`` may also be returned.
    """
    # A sketch that tracks k values overestimates by at most 3.5 / k of the rows, and never underestimates.
    sketch_size = int(8 / error)
    top_k = int(1 / (min_support - error)) + 1
    sketches = (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), F.lit(sketch_size)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(sketch_size)
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    estimates = merged.select(
        "rows",
        F.inline(
            F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
        ),
    )
    frequent = estimates.filter(
        F.col("count") >= F.col("rows") * (min_support - error / 2)
    )
    return frequent.select(F.col("item").alias(column), "count")


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly per group, with ``weight`` as the number of rows each sampled row represents.

    Rows with the same ``key`` are duplicates and count once. The keys with the smallest hashes are selected, so the
    sample is independent of input order. Only keys are shuffled; other columns are joined back for the sampled keys.
    """
    keys = df.select(*group_by, key).distinct()
    sampled = top_per_group(keys, group_by, [F.xxhash64(F.lit(seed), key), key], size)
    weights = keys.groupBy(*group_by).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return lookup(
        df,
        checkpoint(lookup(sampled, weights, group_by).select(key, "weight")),
        [key],
        "inner",
    ).distinct()
