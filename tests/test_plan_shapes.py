"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import pages, similarity
from crawlframe.operators.joins import lookup, with_bloom_flag
from crawlframe.plans import api, crawl, jobs, prices, quotes, shops
from crawlframe.session import session_settings
from crawlframe.sources.checkpoints import checkpoint
from crawlframe.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def many_splits(spark):
    """Force scans to use many input splits to simulate a large table."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        yield


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]))


@pytest.mark.parametrize(
    "query",
    [
        shops.product_cards,
        shops.listing_books_by_position,
        shops.book_details,
        shops.misaligned_listings,
    ]
    + [
        jobs.job_cards,
        quotes.quote_blocks,
        quotes.author_profiles,
        crawl.page_links,
        crawl.next_links,
    ],
)
def test_pages_are_parsed_once_before_single_shuffle(
    spark, sample_dir, many_splits, query
):
    operators = re.findall(
        "Exchange|EvalPython|partial_max_by",
        get_executed_plan(query(spark, sample_dir)),
    )
    assert operators == ["Exchange", "partial_max_by", "EvalPython"]


def test_selector_extraction_does_not_shuffle(spark, sample_dir, many_splits):
    plan = get_executed_plan(
        crawl.selector_extraction(spark, sample_dir).filter("heading IS NOT NULL")
    )
    assert re.findall("Exchange|EvalPython", plan) == ["EvalPython"]
    assert get_scanned_columns(plan) == {"page_id", "html"}


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            shops.book_details,
            {"fetch_id", "url", "fetched_at", "status", "html"},
            "StringEndsWith(url",
        ),
        (
            prices.price_alerts,
            {"listing_id", "run_id", "shop", "title", "price", "rating"},
            "GreaterThan(price,50",
        ),
        (prices.rating_distribution, {"run_id", "rating"}, "IsNotNull(rating)"),
        (quotes.top_authors, {"quote_id", "scraped_at", "author_name"}, ""),
    ],
)
def test_column_pruning_and_predicate_pushdown(
    spark, sample_dir, query, columns, pushed
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert get_scanned_columns(plan) == columns
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", plan)[1]


def test_json_is_parsed_once_in_jvm_before_python_udf(spark, sample_dir):
    plan = get_executed_plan(api.api_records(spark, sample_dir))
    assert re.findall("parseJson|EvalPython", plan) == ["EvalPython", "parseJson"]


def test_api_records_returns_same_rows_regardless_of_split_count(
    spark, awkward_dir, request
):
    few_splits_df = api.api_records(spark, awkward_dir)
    assert get_executed_plan(few_splits_df).count("Exchange") == 1
    expected = few_splits_df.collect()
    request.getfixturevalue("many_splits")
    many_splits_df = api.api_records(spark, awkward_dir)
    assert "REPARTITION" not in get_executed_plan(many_splits_df)
    assert re.findall("parseJson|EvalPython", get_executed_plan(many_splits_df)) == [
        "EvalPython",
        "parseJson",
    ]
    assert_same_rows(many_splits_df, expected)


def test_bloom_filter_flags_only_duplicate_responses_for_shuffle(spark, sample_dir):
    responses_df = read_table(spark, sample_dir, "api_responses")
    duplicates_df = responses_df.groupBy("response_id").count().filter("count > 1")
    flagged_df = with_bloom_flag(
        responses_df, duplicates_df, "response_id", "may_repeat"
    ).filter("may_repeat")
    assert (
        0
        < flagged_df.count()
        == duplicates_df.agg(F.sum("count")).first()[0]
        < 0.1 * responses_df.count()
    )


@pytest.mark.parametrize(
    ("query", "most_parsed"),
    [(shops.category_links, 0.15), (shops.book_catalogue, 0.75)],
)
def test_large_fetch_log_is_pruned_before_parsing(
    spark, sample_dir, distributed, monkeypatch, query, most_parsed
):
    parsed_counts = []
    original_with_fields = pages.with_fields

    def spy_with_fields(df, fields):
        parsed_counts.append(df.count())
        return original_with_fields(df, fields)

    monkeypatch.setattr(pages, "with_fields", spy_with_fields)
    monkeypatch.setattr(
        "crawlframe.plans.shops.catalogues.with_fields", spy_with_fields
    )
    query(spark, sample_dir)
    assert (
        0
        < sum(parsed_counts)
        <= most_parsed * read_table(spark, sample_dir, "shop_pages").count()
    )


def test_page_store_read_does_not_join_or_shuffle(spark, sample_dir, distributed):
    plan = get_executed_plan(crawl.page_store_upsert(spark, sample_dir))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [prices.scatter_sample, prices.top_categories_per_shop, quotes.author_top_tags],
)
def test_top_n_applies_partial_limit_before_shuffle(
    spark, sample_dir, query, monkeypatch
):
    # Disable checkpointing so the sampling step appears in the result's plan.
    monkeypatch.setattr("crawlframe.operators.statistics.checkpoint", lambda df: df)
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.fixture
def similarity_plans(spark, sample_dir, monkeypatch):
    """Return the physical plans for the checkpointed steps and final result of `similar_authors`."""
    plans = []
    monkeypatch.setattr(
        similarity,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(get_executed_plan(quotes.similar_authors(spark, sample_dir)))
    return plans


def test_hot_key_lookup_does_not_shuffle_sets(similarity_plans):
    candidate_plan, overlap_plan = (
        plan for plan in similarity_plans if "_left_band" in plan
    )
    for plan in (candidate_plan, overlap_plan):
        assert "count_if" not in plan and "Union" not in plan
        assert (
            len(re.findall("BroadcastHashJoin.*LeftOuter", plan))
            == plan.count("REPARTITION_BY_NUM")
            == 2
        )


def test_set_ordering_and_sizes_share_one_shuffle(similarity_plans):
    (plan,) = (plan for plan in similarity_plans if "Window" in plan)
    assert re.findall("Exchange|Join", plan) == ["Exchange"]


def test_set_comparison_reads_no_string_columns(similarity_plans):
    candidate_plan, overlap_plan = (
        plan for plan in similarity_plans if "_left_band" in plan
    )
    schemas = re.findall("ReadSchema: (.*)", candidate_plan + overlap_plan)
    assert schemas and not any("string" in schema for schema in schemas)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_against_unmaterialised_aggregate(spark, how):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    with session_settings(spark, skew_settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"], how)
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)
