"""Strict-mode validation for crawl jobs: find start URLs that lead to records with missing required fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.reporting import require_no_violations


def validate_starts(
    starts: DataFrame, records: DataFrame, required: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the total (``records``) and invalid (``faulty``) record counts and a ``passed`` flag per ``start_id``.

    A record is invalid if any ``required`` column is null. ``page_url`` and ``pos`` locate the first invalid record by
    ``order``, and ``fault`` names its first null field. A row of ``starts`` that already has a ``fault`` fails with
    that value, reported at its ``url``.
    """
    error = F.coalesce(*(F.when(F.col(name).isNull(), name) for name in required))
    first_error = F.min(
        F.when(
            error.isNotNull(),
            F.struct(F.struct(*order), error.alias("fault"), "page_url", "pos"),
        )
    )
    record_stats = records.groupBy("start_id").agg(
        F.count("*").alias("records"),
        F.count(error).alias("faulty"),
        first_error.alias("first"),
    )
    start_error = (
        F.col("fault") if "fault" in starts.columns else F.lit(None).cast("string")
    )
    return starts.join(record_stats, "start_id", "left").select(
        "start_id",
        F.zeroifnull("records").alias("records"),
        F.zeroifnull("faulty").alias("faulty"),
        (start_error.isNull() & F.col("first").isNull()).alias("passed"),
        F.coalesce(start_error, "first.fault").alias("fault"),
        F.when(start_error.isNotNull(), F.col("url"))
        .otherwise(F.col("first.page_url"))
        .alias("page_url"),
        "first.pos",
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any start URL failed validation, reporting the first with its page and error."""
    failed = results.filter(~F.col("passed")).select(
        "start_id", "page_url", "pos", "fault"
    )
    require_no_violations(failed.orderBy("start_id"), "starts have a fault")
