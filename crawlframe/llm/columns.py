"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish different texts that share an id."""
    return F.hash("doc_id", sanitized_text()).alias("text_hash")


def assign_fold(num_folds: int) -> Column:
    """Assign a fold using the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of a non-negative array with an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            indices(F.ceil(F.log2(F.size(arr))).cast("int")), arr, scan_step
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Sort an array of (``start``, exclusive ``end``) structs and merge overlapping or adjacent spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        span_indices = indices(F.size(sorted_spans))

        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(span_indices, has_gap_before),
            F.filter(span_indices, lambda i: has_gap_before(i + 1)),
            lambda first, last: F.struct(
                sorted_spans[first]["start"].alias("start"), max_ends[last].alias("end")
            ),
        )

    return let(
        F.sort_array(spans),
        lambda arr: let(
            prefix_scan(arr["end"], F.greatest), lambda max_ends: merge(arr, max_ends)
        ),
    )


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments outside sorted, disjoint spans. UTF-32 allows slicing without scanning the text."""
    byte_order_mark = F.unhex(F.lit("0000FEFF"))

    def split(utf32: Column, excluded: Column) -> Column:
        def get_segment(i: Column) -> Column:
            start = 4 * F.coalesce(F.get(excluded, i - 1)["end"], F.lit(0))
            end = F.coalesce(4 * F.get(excluded, i)["start"], F.length(utf32))
            return F.decode(
                F.concat(byte_order_mark, F.substring(utf32, start + 1, end - start)),
                "UTF-32",
            )

        return F.transform(indices(F.size(excluded) + 1), get_segment)

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(spans, lambda excluded: split(utf32, excluded)),
    )
