"""Row numbers and running aggregates over groups of any size.

A window sorts each group in a single task, so group sizes are checked first. If any group is too large, the rows are
range-partitioned into evenly sized slices, the window runs within each slice, and an offset from the group's earlier
slices is added afterwards. Only the first group in a slice can have earlier slices, so there are fewer offsets than
slices and they can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring

Order = Sequence[Column | str]

# Maximum group size to sort in a single task.
ROWS_PER_WINDOW = 100_000

_SLICE, _CARRY = "_slice", "_carry"


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
    **group_aggs: Column,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` in each group, including the current row.

    ``group_aggs`` names whole-group aggregates to add as well. They need a join only if the groups are sliced.
    """
    df, partition_cols = _partition_for_sort(df, group_cols, order_by)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = df.withColumn(name, F.sum(value).over(running_window))
    if _SLICE not in partition_cols:
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return local_totals.withColumns(
            {column: agg.over(group_window) for column, agg in group_aggs.items()}
        )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = df.groupBy(*partition_cols).agg(F.sum(value).alias("_total"))
    totals = _add_partition_offsets(
        local_totals,
        slice_totals.withColumn(_CARRY, F.sum("_total").over(preceding_slices)),
        partition_cols,
        name,
    )
    if not group_aggs:
        return totals
    aggregates = df.groupBy(*group_cols).agg(
        *(agg.alias(column) for column, agg in group_aggs.items())
    )
    return (
        lookup(totals, aggregates, group_cols)
        if group_cols
        else totals.crossJoin(aggregates)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    name: str = "place",
    **group_aggs: Column,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number in each group, plus any aggregates in ``group_aggs``."""
    return running_total(
        df, group_cols, order_by, F.lit(1), name, **group_aggs
    ).withColumn(name, F.col(name).cast("int"))


def number_consecutive_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add a run ID ``name`` that starts at 1 in each group and increments when the non-null ``value_col`` changes."""
    df, partition_cols = _partition_for_sort(df, group_cols, order_by)
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    flagged = df.withColumn(
        name, (~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))).cast("int")
    )
    local_runs = flagged.withColumn(
        name, F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    if _SLICE not in partition_cols:
        return local_runs
    slice_boundaries = local_runs.groupBy(*partition_cols).agg(
        F.min_by(value_col, name).alias("_first"),
        F.max_by(value_col, name).alias("_last"),
        F.max(name).alias("_stretches"),
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(slice_window)).cast("int")
    )
    new_run_counts = slice_boundaries.withColumn(
        "_begun", F.col("_stretches") - continues_run
    )
    offsets = new_run_counts.withColumn(
        _CARRY, F.sum("_begun").over(slice_window) - F.col("_stretches")
    )
    return _add_partition_offsets(local_runs, offsets, partition_cols, name)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows per group, or overall if ``group_cols`` is empty, with their rank as ``name``."""
    # Below this threshold, Spark limits each group to ``count`` rows per task before the shuffle.
    if count >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, group_cols, order_by, name).filter(
            F.col(name) <= count
        )
    candidates = df if group_cols else top_n_rows(df, order_by, count)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return candidates.withColumn(name, row_number).filter(F.col(name) <= count)


def top_n_rows(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows in sort order. Each task keeps only that many, which avoids a full sort."""
    return df.orderBy(*order_by).limit(count)


def _partition_for_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> tuple[DataFrame, list[str]]:
    """Return the checkpointed rows and the columns that keep each window partition small enough for one task."""
    df, row_count = checkpoint_measuring(df, F.count("*"))
    if (
        row_count <= ROWS_PER_WINDOW
        or df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > ROWS_PER_WINDOW)
        .isEmpty()
    ):
        return df, list(group_cols)
    # Range boundaries come from sampling, so checkpoint to fix them before anything depends on them.
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    ), [*group_cols, _SLICE]


def _add_partition_offsets(
    df: DataFrame, offsets: DataFrame, partition_cols: list[str], name: str
) -> DataFrame:
    joined = lookup(
        df,
        F.broadcast(offsets.filter(F.col(_CARRY) != 0).select(*partition_cols, _CARRY)),
        partition_cols,
    )
    return joined.withColumn(name, F.col(name) + F.coalesce(_CARRY, F.lit(0))).drop(
        _SLICE, _CARRY
    )
