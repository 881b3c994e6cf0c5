"""Tests for persisted tables: out-of-order batches, replayed batches, and interrupted merges."""

import random
import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crawlframe.plans import jobs, quotes
from crawlframe.plans.crawl.fetches import upsert_fetches, open_page_store
from crawlframe.plans.jobs.archive import JobRegistry, archive_runs, read_archive
from crawlframe.plans.jobs.backfill import CardBackfill
from crawlframe.plans.prices import trends
from crawlframe.plans.prices.trends import PriceHistory
from crawlframe.session import session_settings
from crawlframe.sources import folders
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints
from crawlframe.sources.daily_log import DailyLog
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import SCHEMAS, read_listings, read_table
from tests.scraper import Scraper
from tests.support import (
    assert_same_rows,
    at,
    corrupt_files,
    get_executed_plan,
    sql_rows,
    stopping_at_commit,
    write_tables,
)


def make_shuffled_batches(df, num_batches=3):
    """Split the rows randomly into batches, repeating the first batch at the end."""
    rng = random.Random(1)
    batches = [[] for _ in range(num_batches)]
    for row in df.collect():
        rng.choice(batches).append(row)
    return [
        df.sparkSession.createDataFrame(batch, df.schema)
        for batch in (*batches, batches[0])
    ]


def test_upserts_replace_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    assert table.read().isEmpty() and table.superseded() == []
    expected = {}
    for changes in ({"a": 1, None: 2}, {"a": None, "": 3}, {None: 4}, {"b": 5}):
        table.upsert(spark.createDataFrame(list(changes.items()), table.schema))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    superseded_files = [
        path for folder in table.superseded() for path in Path(folder).glob("part-*")
    ]
    assert superseded_files and len(superseded_files) + len(
        table.read().inputFiles()
    ) == len(list(tmp_path.rglob("part-*")))
    corrupt_files(superseded_files)
    table.insert_missing(spark.createDataFrame([(None, 9), ("c", 9)], table.schema))
    assert_same_rows(table.read(), [*expected.items(), ("c", 9)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.upsert(spark.range(2).withColumn("value", F.lit("old")))
    updates_df = spark.range(8).withColumn("value", F.lit("new"))
    with pytest.raises(PySparkException):
        table.upsert(updates_df.filter(F.assert_true(F.col("id") < 7).isNull()))
    with stopping_at_commit(1):
        table.upsert(updates_df)
    assert_same_rows(table.read(), [(0, "old"), (1, "old")])
    table.upsert(updates_df)
    assert_same_rows(table.read(), updates_df.collect())


def test_small_batch_reads_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "a table's folder"), "id bigint, turn int", ["id"]
    )
    for version in (1, 2):
        table.upsert(spark.range(400).withColumn("turn", F.lit(version)))
    batch_df = spark.range(7, 8).withColumn("turn", F.lit(3))
    unaffected_files = [
        path
        for path in tmp_path.rglob("part-*")
        if 7 not in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(unaffected_files) == 2 * 7
    corrupt_files(unaffected_files)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        table.merge(batch_df, ["turn"], keep_latest=True)
        assert_same_rows(table.read(touched_by=batch_df).filter("turn <> 2"), [(7, 3)])


def test_single_storefront_crawl_rewrites_one_page_store_partition(spark, tmp_path):
    def make_fetches(shops, fetch_id):
        urls = [
            f"http://market/shop-{shop}/book-{book}/index.html"
            for shop in shops
            for book in range(1000)
        ]
        return spark.createDataFrame(
            [(url, "market", fetch_id, at(0), 200, "") for url in urls], store.schema
        )

    store = open_page_store(spark, str(tmp_path))
    upsert_fetches(store, make_fetches(range(30), 1))
    upsert_fetches(store, make_fetches([7], 2))
    assert len(store.superseded()) == 1
    assert re.search(
        r"PartitionFilters: \[[^\]]*_part",
        get_executed_plan(store.read(touched_by=make_fetches([7], 2))),
    )
    files_before = set(tmp_path.rglob("part-*"))
    upsert_fetches(store, make_fetches([3, 7], 1))
    assert set(tmp_path.rglob("part-*")) == files_before
    assert_same_rows(store.read().groupBy("fetch_id").count(), [(1, 29_000), (2, 1000)])
    assert not spark.catalog.listTables()


def test_insert_missing_is_append_only_and_accepts_narrower_key_type(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, turn int", ["id"])
    table.insert_missing(spark.range(50).withColumn("turn", F.lit(1)))
    table.insert_missing(
        spark.range(48, 52).select(F.col("id").cast("int"), F.lit(2).alias("turn"))
    )
    assert_same_rows(
        table.read(), [(row_id, 1 + (row_id >= 50)) for row_id in range(52)]
    )
    assert table.superseded() == []


def test_markers_are_not_overwritten_and_temp_files_are_not_listed(spark, tmp_path):
    folders.create_marker(spark, f"{tmp_path}/1", "first é")
    with pytest.raises(FileExistsError):
        folders.create_marker(spark, f"{tmp_path}/1", "second")
    assert folders.list_markers(spark, str(tmp_path)) == ["1"]
    assert folders.read_marker(spark, f"{tmp_path}/1") == "first é"


def test_daily_log_completes_partial_append_and_preserves_other_days(spark, tmp_path):
    df = spark.range(9).withColumn(
        "day", F.date_from_unix_date((F.col("id") % 3).cast("int"))
    )
    log = DailyLog(spark, str(tmp_path), df.schema, ["id"], "day")
    log.add(df.filter("id < 5"))
    assert_same_rows(
        log.add(df.union(df).filter("id % 3 = 1")).select("id"), [(1,), (4,), (7,)]
    )
    assert sorted(row.id for row in log.read().collect()) == [0, 1, 2, 3, 4, 7]


def test_only_owned_checkpoints_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    checkpointed_df = checkpoint(spark.range(3))
    checkpoint_file = Path(checkpointed_df.inputFiles()[0].removeprefix("file:"))
    release_checkpoints(external_df, checkpointed_df)
    assert external_df.count() == 3 and not checkpoint_file.exists()
    with pytest.raises(KeyError):
        folders.remove_scratch_folder(spark, str(tmp_path))


def test_page_store_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    for batch_df in make_shuffled_batches(read_table(spark, awkward_dir, "shop_pages")):
        upsert_fetches(open_page_store(spark, str(tmp_path)), batch_df)
    assert_same_rows(
        open_page_store(spark, str(tmp_path)).read(),
        sql_rows(awkward_dir, "page_store_upsert"),
    )


def test_job_registry_handles_out_of_order_runs_replays_and_late_postings(
    spark, awkward_dir, tmp_path
):
    postings_df = read_table(spark, awkward_dir, "job_postings")
    registry = JobRegistry(spark, str(tmp_path))
    registry.merge_run(postings_df.filter("posting_id > 150"), 2)
    with stopping_at_commit(1):
        registry.merge_run(postings_df, 8)
    for run_id in (8, 2, 1, 8, 3):
        registry.merge_run(postings_df, run_id)
    assert_same_rows(registry.read(), sql_rows(awkward_dir, "job_posting_upsert"))


def test_late_observations_split_price_periods(
    spark, awkward_dir, tmp_path, distributed
):
    history = PriceHistory(spark, str(tmp_path))
    batch_dfs = make_shuffled_batches(read_listings(spark, awkward_dir))
    with stopping_at_commit(2):
        history.merge(batch_dfs[2])
    for batch_df in batch_dfs:
        history.merge(batch_df)
    assert_same_rows(history.read(), sql_rows(awkward_dir, "price_history"))


def make_listing_row(listing_id, book, day, price):
    return (
        listing_id,
        1,
        "s",
        at(day * 24 * 60),
        "Tide",
        float(price),
        3,
        1,
        "Sea",
        f"http://s/books/{book}",
    )


def test_in_order_batch_skips_earlier_observations_and_late_batch_reads_from_its_period(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path / "out"))
    rows = []

    def merge_and_get_days_read(*batch):
        rows.extend(batch)
        with mock.patch.object(
            trends, "continued_periods", wraps=trends.continued_periods
        ) as spy:
            history.merge(spark.createDataFrame(list(batch), SCHEMAS["book_listings"]))
        observations_df = spy.call_args.args[1]
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(day",
            get_executed_plan(observations_df),
        )
        return {(row.day - at(0).date()).days for row in observations_df.collect()}

    merge_and_get_days_read(
        *(make_listing_row(day, "a", day, day // 10) for day in range(40))
    )
    assert merge_and_get_days_read(
        make_listing_row(40, "a", 40, 3), make_listing_row(41, "a", 41, 9)
    ) == {40, 41}
    assert merge_and_get_days_read(make_listing_row(99, "a", 35, 7)) == set(
        range(30, 42)
    )
    assert_same_rows(
        history.read(),
        sql_rows(write_tables(tmp_path / "in", book_listings=rows), "price_history"),
    )


def test_incremental_price_history_matches_full_recompute_with_many_ties(
    spark, tmp_path
):
    rng = random.Random(4)
    history = PriceHistory(spark, str(tmp_path / "out"))
    rows = [
        make_listing_row(
            n, rng.randrange(600), rng.randrange(12), rng.choice([1, 1, 1, 2])
        )
        for n in range(6000)
    ]
    batches = [[] for _ in range(4)]
    for row in rows:
        batches[
            rng.randrange(4) if rng.random() < 0.15 else (row[3] - at(0)).days // 3
        ].append(row)
    batch_dfs = [
        spark.createDataFrame(batch, SCHEMAS["book_listings"]) for batch in batches
    ]
    history.merge(batch_dfs[0])
    with stopping_at_commit(2):
        history.merge(batch_dfs[1])
    for batch_index in (2, 1, 3):
        history.merge(batch_dfs[batch_index])
    assert_same_rows(
        history.read(),
        sql_rows(write_tables(tmp_path / "in", book_listings=rows), "price_history"),
    )


def test_author_cache_merge_is_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    with stopping_at_commit(2):
        quotes.author_cache_merge(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = quotes.author_cache_merge(spark, awkward_dir, str(tmp_path))
        assert_same_rows(merged_df, Scraper(awkward_dir).author_cache_merge())


def test_backfill_skips_committed_days_and_rewrites_uncommitted_days(
    spark, awkward_dir, tmp_path
):
    def list_data_files():
        return set(tmp_path.glob("job_cards/fetch_day=*/part-*"))

    fetches_df = read_table(spark, awkward_dir, "board_pages")
    expected = list(Scraper(awkward_dir).resumable_card_backfill())
    backfill = CardBackfill(spark, str(tmp_path))
    (first_day,) = backfill.advance(fetches_df, 1)
    committed_files = list_data_files()
    with stopping_at_commit(1):
        backfill.advance(fetches_df, 1)
    uncommitted_files = list_data_files() - committed_files
    assert_same_rows(
        backfill.read(), [card for card in expected if card[2] == first_day]
    )

    assert_same_rows(
        jobs.resumable_card_backfill(spark, awkward_dir, str(tmp_path)), expected
    )
    final_files = list_data_files()
    assert (
        committed_files < final_files
        and uncommitted_files
        and not uncommitted_files & final_files
    )
    assert_same_rows(
        jobs.resumable_card_backfill(spark, awkward_dir, str(tmp_path)), expected
    )
    assert list_data_files() == final_files


def test_backfill_reprocesses_day_with_late_fetches(spark, awkward_dir, tmp_path):
    CardBackfill(spark, str(tmp_path)).advance(
        read_table(spark, awkward_dir, "board_pages").filter("fetch_id < 4"), 99
    )
    cards_df = jobs.resumable_card_backfill(spark, awkward_dir, str(tmp_path))
    assert_same_rows(cards_df, Scraper(awkward_dir).resumable_card_backfill())


def test_rearchiving_run_leaves_other_runs_unchanged(spark, awkward_dir, tmp_path):
    jobs.stamped_run_archive(spark, awkward_dir, str(tmp_path))
    files_before = set(tmp_path.glob("*/part-*"))
    third_run_df = read_table(spark, awkward_dir, "job_postings").filter("run_id = 3")
    archive_runs(
        third_run_df, read_table(spark, awkward_dir, "crawl_runs"), str(tmp_path)
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.glob("*/part-*"))
    } == {"jobs_20260316_000000"}
    assert_same_rows(
        read_archive(spark, str(tmp_path)), sql_rows(awkward_dir, "stamped_run_archive")
    )


def test_scratch_and_default_output_folders_are_under_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert folders.scratch_folder(spark).startswith(shared_folder)
    assert folders.resolve_output_folder(spark, None, "job").startswith(shared_folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(mock_spark)
