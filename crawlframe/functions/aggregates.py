"""Aggregate expressions that handle degenerate groups, such as those with zero total weight or zero variance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.text import as_column

# A correlation this close to zero is floating-point noise, and its sign depends on row order.
_FLOAT_TOLERANCE = 1e-9


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute the weighted mean of rows where both columns are non-null, or 0 if their total weight is not positive."""
    value = as_column(value)
    weight = as_column(weight)
    total_weight = F.sum(F.when(value.isNotNull(), weight))
    return F.when(total_weight > 0, F.sum(value * weight) / total_weight).otherwise(0.0)


def correlation(x_col: Column | str, y_col: Column | str) -> Column:
    """Compute Pearson's r over non-null pairs. Return null if either column is constant, where ``corr`` would raise."""
    x_col, y_col = as_column(x_col), as_column(y_col)
    x = F.when(y_col.isNotNull(), x_col)
    y = F.when(x_col.isNotNull(), y_col)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        both_vary,
        F.when(F.abs(r) < _FLOAT_TOLERANCE, 0.0)
        .when(F.abs(r) > 1, F.signum(r))
        .otherwise(r),
    )
