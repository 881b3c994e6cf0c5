"""Split a log into batches for merging into a stored table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the integer column ``sequence_col``.

    Fewer batches are returned if the column spans too few values. The range filters are pushed down to the scan, so a
    log stored in sequence order is read only once overall.
    """
    min_seq, max_seq = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return []
    boundaries = sorted(
        {
            min_seq + (max_seq + 1 - min_seq) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        df.filter(F.col(sequence_col).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
