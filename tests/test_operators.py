"""Test generic operators against brute-force results, using many partitions and a hot key with a third of the rows."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.operators import chains, joins, ordering
from crawlframe.operators.base_links import follow_chains_from_bases
from crawlframe.operators.batches import split_into_batches
from crawlframe.operators.dedup import keep_first, keep_last
from crawlframe.operators.joins import grid_join, lookup
from crawlframe.operators.pagination import follow_chains
from crawlframe.operators.similarity import cooccurrence, similar_sets
from crawlframe.operators.statistics import describe_by, frequent_values, histogram
from crawlframe.operators.tags import top_tags
from crawlframe.sources.checkpoints import checkpoint_measuring
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("distributed")

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 3 + [None, "", "a", "b", "c", f"rare{sort_key}"]),
        sort_key,
        _rng.choice([1, 1, 1, 1, 2, 5]),
    )
    for sort_key in _rng.sample(range(5000), 600)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, turn int, value int")


def groups():
    rows_by_key = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    return rows_by_key.values()


def test_keep_first_and_last(rows):
    assert_same_rows(
        keep_first(rows, ["key"], ["turn"]), [group[0] for group in groups()]
    )
    assert_same_rows(
        keep_last(rows, ["key"], ["turn"]), [group[-1] for group in groups()]
    )


def test_running_total_accumulates_across_partitions(rows):
    expected = [
        (*row, total)
        for group in groups()
        for row, total in zip(group, itertools.accumulate(r[2] for r in group))
    ]
    assert_same_rows(
        ordering.running_total(rows, ["key"], ["turn"], F.col("value"), "total"),
        expected,
    )


def test_with_row_number_without_group_keys(rows):
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(ROWS, key=lambda row: (-row[2], row[1])), 1)
    ]
    assert_same_rows(
        ordering.with_row_number(rows, [], [F.desc("value"), "turn"]), expected
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("rows_per_window", [1, 10**6])
def test_aggregates_cover_whole_group_regardless_of_window_size(
    rows, monkeypatch, rows_per_window, by
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    group_sizes = Counter(row[: len(by)] for row in ROWS)
    result_df = ordering.with_row_number(rows, by, ["turn"], size=F.count("*")).drop(
        "place"
    )
    assert_same_rows(result_df, [(*row, group_sizes[row[: len(by)]]) for row in ROWS])


@pytest.mark.parametrize("count", [3, 5000])
def test_top_per_group(rows, count):
    expected = [
        (*row, rank)
        for group in groups()
        for rank, row in enumerate(group[::-1][:count], 1)
    ]
    assert_same_rows(
        ordering.top_per_group(rows, ["key"], [F.desc("turn")], count), expected
    )


def test_consecutive_runs_span_partitions(rows):
    expected = [
        (*row, run_number)
        for group in groups()
        for run_number, (_, run) in enumerate(
            itertools.groupby(group, lambda row: row[2]), 1
        )
        for row in run
    ]
    assert_same_rows(
        ordering.number_consecutive_runs(rows, ["key"], ["turn"], "value", "stretch"),
        expected,
    )
    single_run_df = ordering.number_consecutive_runs(
        rows.withColumn("value", F.lit(1)), [], ["turn"], "value", "stretch"
    )
    assert {row.stretch for row in single_run_df.collect()} == {1}


def test_describe_by_computes_exact_medians(spark):
    samples = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "tied": [1.0, 1.0, 4.0, 4.0],
        "one": [7.0, None],
    }
    samples |= {
        f"size{size}": [float(_rng.randrange(size)) for _ in range(size)]
        for size in (2, 3, 50, 301, 400)
    }
    pairs = [(key, value) for key, values in samples.items() for value in values] + [
        ("none", None)
    ]
    expected = [("none", 0, None, None, None, None)]
    for key, values in samples.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                key,
                len(non_null),
                min(non_null),
                max(non_null),
                statistics.fmean(non_null),
                statistics.median(non_null),
            )
        )
    assert_same_rows(
        describe_by(
            spark.createDataFrame(pairs, "key string, value double"), ["key"], "value"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values",
    [[5.0, 5.0], [0.0], [-3.0, 0.0, 0.1, 17.0], [_rng.gauss(0, 9) for _ in range(300)]],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, 20))
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    assert_same_rows(
        histogram(df, "value", 20), zip(range(1, 21), edges, edges[1:], counts)
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 400_000
    expected = {"hot": 130_000, "just": 2000}
    id_col = F.col("id")
    value_col = (
        F.when(id_col < 130_000, "hot")
        .when(id_col < 132_000, "just")
        .when(id_col < 133_590, "short")
    )
    df = (
        spark.range(row_count)
        .repartition(8)
        .select(value_col.otherwise(id_col.cast("string")).alias("value"))
    )
    actual = dict(frequent_values(df, "value", 0.005, 0.001).collect())
    assert actual == pytest.approx(expected, abs=0.001 * row_count)


def test_lookup_matches_null_keys_and_keeps_every_row(spark, rows):
    names = {"hot": "Hot", None: "Nobody", "unused": "Unused"}
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    assert_same_rows(
        lookup(rows, lookup_df, ["key"]), [(*row, names.get(row[0])) for row in ROWS]
    )


@pytest.mark.parametrize("count_first", [False, True])
def test_grid_join_matches_inner_join_and_distributes_hot_key(rows, count_first):
    left_df = rows.select("key", "turn")
    right_df = rows.filter("value > 1").select("key", F.col("turn").alias("other"))
    joined_df = grid_join(
        left_df, right_df, "key", cell_rows=10, count_first=count_first
    )
    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in joined_rows], left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


@pytest.mark.parametrize(
    "numbers", [[], [4], [1, 2], [-(2**63), 0, 5, 2**63 - 1], list(range(10))]
)
def test_batches_contain_each_row_exactly_once(spark, numbers):
    batches = split_into_batches(
        spark.createDataFrame([(number,) for number in numbers], "id bigint"), "id", 3
    )
    assert [row.id for batch in batches for row in batch.collect()] == numbers
    assert len(batches) == min(3, len(numbers))


def walk_chain(links, url):
    visited = {}
    while url in links and url not in visited:
        visited[url] = len(visited) + 1
        url = links[url]
    return visited.items()


def check_chains(spark, links, start_urls, **options):
    pages_df = spark.createDataFrame(list(links.items()), "url string, next_url string")
    starts_df = spark.createDataFrame(
        list(enumerate(start_urls)), "start_id int, url string"
    )
    expected = [
        (start_id, *visit)
        for start_id, url in enumerate(start_urls)
        for visit in walk_chain(links, url)
    ]
    assert_same_rows(
        follow_chains(pages_df, starts_df, **options).select(
            "start_id", "url", "page_no"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "hash_bits"), [(10**6, 63), (280, 6), (0, 63)]
)
def test_follow_chains_handles_cycles_merges_and_dead_ends(
    spark, monkeypatch, broadcast_rows, hash_bits
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    links = {
        str(page): _rng.choice([None, *[str(_rng.randrange(330))] * 40])
        for page in range(300)
    }
    check_chains(
        spark,
        links | {"self": "self"},
        [*links, "self", "self", "never fetched"],
        hash_bits=hash_bits,
    )


def test_iterations_checkpoint_only_integer_columns_and_unfinished_chains(
    spark, distributed, monkeypatch
):
    rows_per_iteration = []

    def spy_checkpoint(df, measure):
        checkpointed_df, metric = checkpoint_measuring(df, measure)
        assert {dtype for _, dtype in checkpointed_df.dtypes} <= {"int", "bigint"}
        if "page_no" in checkpointed_df.columns:
            rows_per_iteration.append(checkpointed_df.count())
        return checkpointed_df, metric

    monkeypatch.setattr(chains, "checkpoint_measuring", spy_checkpoint)
    links = {f"long/{page}": f"long/{page + 1}" for page in range(10)} | {
        f"short/{site}": None for site in range(100)
    }
    check_chains(spark, links, ["long/0", *(f"short/{site}" for site in range(100))])
    assert rows_per_iteration == [102, 4, 8, 11]


def test_each_chain_resolves_links_against_its_base_url(spark):
    hrefs = {f"http://a/deep/{page}/": f"deep/{page + 1}/" for page in range(300)} | {
        "http://a/": "deep/0/"
    }
    hrefs |= {
        "http://b/x/1": "../y/2",
        "http://b/y/2": "3",
        "http://b/y/3": None,
        "http://b/x/3": "/y/4",
    }
    hrefs |= {"http://b/y/4": "?p=5", "http://b/x/1?p=5": "3"}
    start_urls = [
        "http://a/",
        "http://a/deep/5/",
        "http://b/x/1",
        "http://b/y/2",
        "http://never/",
    ]
    pages_df = spark.createDataFrame(
        list(hrefs.items()), "url string, next_href string"
    )
    starts_df = spark.createDataFrame(
        [(url, url) for url in start_urls], "base string, url string"
    )
    expected = [
        (base, *visit)
        for base in start_urls
        for visit in walk_chain(
            {url: href and urljoin(base, href) for url, href in hrefs.items()}, base
        )
    ]
    assert_same_rows(
        follow_chains_from_bases(pages_df, starts_df).select("base", "url", "page_no"),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 9700])
def test_long_chains_and_cycles_at_boundary_lengths(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    links = {}
    for length in (15, 16, 17, 255, 256, 257, 4100):
        links |= {
            f"line{length}/{page}": f"line{length}/{page + 1}" for page in range(length)
        }
        links |= {
            f"ring{length}/{page}": f"ring{length}/{(page + 1) % length}"
            for page in range(length)
        }
    check_chains(spark, links, [url for url in links if url.endswith(("/0", "/9"))])


def make_random_sets():
    base_sets = [
        _rng.sample(range(400), _rng.choice([4, 6, 9, 12, 150])) for _ in range(12)
    ]
    sets = {
        f"o{n}": {m for m in _rng.choice(base_sets) if _rng.random() < 0.8} | {-1}
        for n in range(150)
    }
    return sets | {
        "half": set(range(500, 505)),
        "whole": set(range(500, 510)),
        "copy": set(range(500, 510)),
    }


def make_memberships_df(spark, sets):
    return spark.createDataFrame(
        [(owner, m) for owner in sets for m in sets[owner]], "owner string, member int"
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.7, 1.0])
def test_similar_sets_finds_every_pair(spark, threshold):
    sets = make_random_sets()
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= 5)
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_owners, 2)
    ]
    result_df = similar_sets(
        make_memberships_df(spark, sets), threshold, min_size=5, cell_rows=4
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] >= threshold])


@pytest.mark.parametrize("rows_per_window", [1, 10**6])
def test_similar_sets_with_null_and_empty_keys(spark, monkeypatch, rows_per_window):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    sets = {
        "é": {None, 1, 2},
        "": {None, 1, 2, 3},
        "x": {None},
        "y": {None},
        None: {7, 8},
        "z": {7, 8},
        "lone": {9},
    }
    assert_same_rows(
        similar_sets(make_memberships_df(spark, sets), 0.5), [("", "é", 3, 0.75)]
    )
    assert similar_sets(make_memberships_df(spark, {}), 0.5).isEmpty()


def test_cooccurrence_with_large_sets(spark):
    sets = dict(itertools.islice(make_random_sets().items(), 25))
    pair_counts = Counter(
        pair
        for members in sets.values()
        for pair in itertools.combinations(sorted(members), 2)
    )
    assert_same_rows(
        cooccurrence(make_memberships_df(spark, sets), cell_rows=20),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


@pytest.mark.parametrize("wide_tags", [2, 20, 1000])
def test_top_tags_are_exact_without_exploding_heavily_tagged_quotes(spark, wide_tags):
    tags_by_quote = dict(itertools.islice(make_random_sets().items(), 40)) | {
        "wide": set(range(100, 400))
    }
    authorships = {
        (quote, f"author{n}")
        for n in range(60)
        for quote in _rng.sample([*tags_by_quote, "untagged"], 1 + n % 4)
    }
    authorships |= {("wide", f"author{n}") for n in range(40, 70)}
    counts_by_author = defaultdict(Counter)
    for quote, author in authorships:
        counts_by_author[author].update(tags_by_quote.get(quote, ()))
    expected = [
        (author, tag, tag_counts[tag], rank)
        for author, tag_counts in counts_by_author.items()
        for rank, tag in enumerate(
            sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:3], 1
        )
    ]
    authorships_df = spark.createDataFrame(
        sorted(authorships), "quote string, author_name string"
    )
    assert_same_rows(
        top_tags(
            authorships_df,
            make_memberships_df(spark, tags_by_quote).toDF("quote", "tag"),
            3,
            wide_tags,
        ),
        expected,
    )
