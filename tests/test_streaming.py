"""Tests that streaming output is unaffected by batch boundaries, input order, replays and interruptions."""

import re
from unittest import mock

import pytest

from crawlframe import streaming
from crawlframe.sources.tables import SCHEMAS
from crawlframe.streaming import runner
from crawlframe.streaming.fetches import CardEnrichment
from tests.scraper import Scraper
from tests.support import (
    SQL_FILES,
    assert_same_rows,
    at,
    corrupt_files,
    get_executed_plan,
    sql_rows,
    stopping_at_commit,
    write_part,
    write_tables,
)

SOURCES = {
    "stream_api_ingest": "api_responses",
    "stream_card_detail_join": "shop_pages",
    "stream_category_ranking": "book_listings",
    "stream_fetch_health": "shop_pages",
    "stream_job_dedup": "job_postings",
    "stream_live_catalogue": "shop_pages",
    "stream_pagination_chains": "shop_pages",
    "stream_price_alerts": "book_listings",
    "stream_product_cards": "shop_pages",
    "stream_quote_enrichment": "quote_records",
}


def expected_rows(data_dir, name):
    return (
        sql_rows(data_dir, name)
        if name in SQL_FILES
        else getattr(Scraper(data_dir), name)()
    )


def delete_last_commits(output_dir):
    """Delete each stream's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(output_dir.glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(
            commit_dir.glob("[0-9]*"), key=lambda path: int(path.name), default=None
        )
        for path in (
            [last_commit, *commit_dir.glob(f".{last_commit.name}.crc")]
            if last_commit
            else []
        ):
            path.unlink()


@pytest.mark.parametrize(
    ("name", "commit"), [("stream_category_ranking", 1), ("stream_api_ingest", 2)]
)
def test_stream_recovers_from_sink_failure(spark, awkward_dir, tmp_path, name, commit):
    run_stream = getattr(streaming, name)
    with stopping_at_commit(commit):
        run_stream(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        run_stream(spark, awkward_dir, str(tmp_path)), expected_rows(awkward_dir, name)
    )


def make_card_fetch(fetch_id, minutes):
    card_html = '<article class="product_pod"><h3><a href="b/index.html" title="Tide">T</a></h3></article>'
    return fetch_id, "s", "http://s/", at(minutes), 200, card_html


def make_book_fetch(fetch_id, minutes):
    return fetch_id, "s", "http://s/b/index.html", at(minutes), 200, ""


def test_fetch_thirty_days_late_reads_only_surrounding_hours(spark, tmp_path):
    enrichment = CardEnrichment(spark, str(tmp_path))
    minutes_per_day = 24 * 60
    hourly_fetches = [make_card_fetch(hour, 60 * hour + 40) for hour in range(32 * 24)]
    enrichment.add(spark.createDataFrame(hourly_fetches, SCHEMAS["shop_pages"]))
    required_partitions = {
        f"day={at(day * minutes_per_day).date()}" for day in (0, 1, 31)
    }
    corrupt_files(
        path
        for path in tmp_path.rglob("part-*")
        if path.parent.name not in required_partitions
    )

    batch_df = spark.createDataFrame(
        [
            make_book_fetch(-1, minutes_per_day + 10),
            make_book_fetch(-2, 31 * minutes_per_day + 610),
        ],
        SCHEMAS["shop_pages"],
    )
    with mock.patch.object(
        enrichment, "fetches_around", wraps=enrichment.fetches_around
    ) as spy:
        enrichment.add(batch_df)
    nearby_df = enrichment.fetches_around(*spy.call_args.args)
    assert sorted(row.fetch_id for row in nearby_df.collect()) == [
        -2,
        -1,
        23,
        24,
        25,
        753,
        754,
        755,
    ]
    assert re.search(r"PushedFilters: \[In\(hour", get_executed_plan(nearby_df))
    assert_same_rows(
        enrichment.enriched.read().select("fetch_id", "detail_fetch_id"),
        [(23, -1), (753, -2)],
    )


def test_retry_after_failed_fetch_write_does_not_duplicate_matches(spark, tmp_path):
    enrichment = CardEnrichment(spark, str(tmp_path))
    batch_df = spark.createDataFrame(
        [make_card_fetch(1, 0), make_book_fetch(2, 60), make_book_fetch(3, 61)],
        SCHEMAS["shop_pages"],
    )
    with mock.patch.object(
        enrichment.fetches, "add", side_effect=OSError
    ), pytest.raises(OSError):
        enrichment.add(batch_df)
    enrichment.add(batch_df)
    enrichment.add(
        spark.createDataFrame([make_card_fetch(4, 30)], SCHEMAS["shop_pages"])
    )
    assert_same_rows(
        enrichment.enriched.read().select("fetch_id", "detail_fetch_id"),
        [(1, 2), (4, 2), (4, 3)],
    )


def test_summary_aggregates_only_new_rows_even_after_checkpoint_reset(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch_index in range(2):
        write_part(
            data_dir,
            "shop_pages",
            [make_book_fetch(fetch_id, 0) for fetch_id in range(50 + batch_index)],
            f"d{batch_index}",
        )
        streaming.stream_fetch_health(spark, data_dir, output_dir)
    log_df = spark.read.parquet(f"{output_dir}/fetch_health_log")
    assert sorted(
        row["count"] for row in log_df.groupBy("batch").count().collect()
    ) == [1, 50]

    original_drain = runner._drain
    monkeypatch.setattr(
        runner,
        "_drain",
        lambda writer, _, name: original_drain(
            writer, str(tmp_path / "elsewhere"), name
        ),
    )
    write_part(data_dir, "shop_pages", [make_book_fetch(99, 0)], "d2")
    assert (
        streaming.stream_fetch_health(spark, data_dir, output_dir).first().fetches == 52
    )
