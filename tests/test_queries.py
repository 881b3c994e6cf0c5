"""Test every deterministic query against a reference implementation on sample data, edge cases and empty tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from decimal import Decimal

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.cli import COMMANDS
from tests.columns import assert_schema
from tests.scraper import Scraper, canonical
from tests.support import SQL_FILES, as_if_large, assert_same_rows, run_sql

SCRAPER_QUERIES = sorted(name for name in vars(Scraper) if not name.startswith("_"))


def check_against_sql(spark, data_dir, name):
    result_df = COMMANDS[name](spark, data_dir)
    expected = run_sql(data_dir, name)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


def check_against_scraper(spark, data_dir, name):
    rows = assert_schema(name, COMMANDS[name](spark, data_dir)).collect()
    if name == "api_ingest":
        rows = [
            (*row[:-1], canonical(json.loads(row.record, parse_float=Decimal)))
            for row in rows
        ]
    assert_same_rows(rows, getattr(Scraper(data_dir), name)())


CHECKS = dict.fromkeys(SQL_FILES, check_against_sql) | dict.fromkeys(
    SCRAPER_QUERIES, check_against_scraper
)


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward-as-if-large", "empty"]
)
def checks(request, spark):
    """Submit the selected checks for one dataset to a thread pool, since a small query leaves most cores idle."""
    dataset, _, scale_mode = request.param.partition("-")
    data_dir = request.getfixturevalue(f"{dataset}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with as_if_large(spark) if scale_mode else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            name: pool.submit(CHECKS[name], spark, data_dir, name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_reference(checks, name):
    checks[name].result()
