"""Job reporting: summary messages, DataFrame previews and data quality errors."""

from pyspark.sql import DataFrame


class DataQualityError(RuntimeError):
    """Raised in strict mode for invalid input that the job would otherwise tolerate."""


def report(message: str) -> None:
    """Print one line of a job's summary."""
    print(message, flush=True)


def preview(title: str, df: DataFrame, num_rows: int = 10) -> None:
    """Print a title and the first ``num_rows`` rows. Only those rows are collected to the driver."""
    report(f"{title}:")
    df.show(num_rows, truncate=60)


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise ``DataQualityError`` with the row count and an example row if ``violations`` isn't empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(
            f"{violations.count()} {description}, for example {example.asDict()}"
        )
