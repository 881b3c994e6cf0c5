"""Helpers for building input tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import chain, repeat
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import crawlframe
from crawlframe.operators import joins, ordering
from crawlframe.session import session_settings
from crawlframe.sources import keyed_table
from crawlframe.sources.tables import SCHEMAS

SQL_FILES = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in sorted((Path(crawlframe.__file__).parent / package).rglob("*.sql"))
}


def at(minutes: float) -> datetime:
    """Return the UTC timestamp `minutes` after the start of the test data."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(minutes=minutes)


def write_part(
    data_dir: Path | str, table: str, rows: list[tuple], part_id: str = "0"
) -> None:
    """Write one Parquet part file to an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_id}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables and return the dataset path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL file in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(
            SQL_FILES[query_name].read_text(encoding="utf-8")
        ).to_arrow_table()


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, query_name).to_pylist()


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: many partitions, split window groups and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with (
        session_settings(spark, settings),
        mock.patch.object(ordering, "ROWS_PER_WINDOW", 1),
        mock.patch.object(joins, "BROADCAST_ROWS", 0),
    ):
        yield


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure in the n-th upsert, after its rows are written but before they are committed."""
    side_effects = chain(
        [mock.DEFAULT] * (number - 1), repeat(OSError("stopped halfway"))
    )
    with mock.patch.object(
        keyed_table,
        "create_marker",
        wraps=keyed_table.create_marker,
        side_effect=side_effects,
    ):
        with pytest.raises(Exception, match="stopped halfway"):
            yield


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so that reading any of them fails."""
    for path in paths:
        path.write_bytes(b"unreadable")


def read_part_bytes(directory: Path | str) -> bytes:
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    )


def read_csv_rows(directory: Path) -> list[dict]:
    """Read exported CSV part files without Spark, as an external tool would."""
    csv.field_size_limit(2**30)
    rows = []
    for part in sorted(directory.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_rows(directory: Path) -> list[dict]:
    return [json.loads(line) for line in read_part_bytes(directory).splitlines()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance. Rows and structs may be tuples or dicts."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return value.isoformat() if isinstance(value, date) else value


def _sort_key(row: tuple) -> tuple:
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
