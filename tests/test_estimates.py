"""Tests that compare sketches and samples with exact results, and evaluate models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from crawlframe.operators.classifier import WordClassifier
from crawlframe.operators.learning import cluster_vectors
from crawlframe.plans import jobs, prices, quotes
from tests.support import assert_same_rows, at, load, write_part, write_tables


def load_priced_listings(data_dir):
    return [
        row
        for row in load(data_dir, "book_listings")
        if row["price"] is not None and math.isfinite(row["price"])
    ]


def most_common(counts, limit):
    return sorted(counts, key=lambda value: (-counts[value], value))[:limit]


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    by_category = defaultdict(list)
    for row in load_priced_listings(data_dir):
        by_category[row["category"]].append(row["price"])
    by_category.pop(None, None)
    rows = sorted(prices.approx_price_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (name, pct) for name in sorted(by_category) for pct in (5, 25, 50, 75, 95, 99)
    ]
    for category, pct, price_count, price in rows:
        sorted_prices = sorted(by_category[category])
        ranks = range(
            bisect_left(sorted_prices, price) + 1,
            bisect_right(sorted_prices, price) + 1,
        )
        assert price_count == len(sorted_prices)
        assert (
            min(abs(rank - price_count * pct / 100) for rank in ranks)
            <= 0.002 * price_count + 1
        )


def test_approx_distinct_jobs_is_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in load(data_dir, "job_postings"):
        for group in (
            ("board", row["board"]),
            ("run", str(row["run_id"])),
            ("all", ""),
        ):
            groups[group].append((row["title"], row["company"], row["location"]))
    rows = jobs.approx_distinct_jobs(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(postings)) for group, postings in groups.items()],
    )
    for scope, label, _, estimate in rows:
        assert estimate == pytest.approx(len(set(groups[scope, label])), rel=0.03)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    postings = [
        (n, n % 2, f"b{n % 3}", at(0), f"job {n}", None, "", "", "", "")
        for n in range(90_000)
    ]
    data_dir = write_tables(tmp_path, job_postings=postings)
    baseline = jobs.approx_distinct_jobs(spark, data_dir).collect()
    assert [row.jobs for row in baseline] == pytest.approx(
        [row.postings for row in baseline], rel=0.04
    )
    write_part(data_dir, "job_postings", postings[::-7], "repeats")
    assert_same_rows(
        jobs.approx_distinct_jobs(spark, data_dir).drop("postings"),
        [(*r[:2], r.jobs) for r in baseline],
    )


def test_approx_frequent_authors_finds_heavy_hitters(spark, data_dir):
    counts = Counter(
        row["author_name"] or "" for row in load(data_dir, "quote_records")
    )
    estimates = dict(quotes.approx_frequent_authors(spark, data_dir).collect())
    total = counts.total()
    assert {
        name for name in counts if counts[name] >= 0.005 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_stratified_sample_is_full_size_representative_and_order_independent(
    spark, data_dir, tmp_path
):
    eligible = {
        row["listing_id"]: row
        for row in load_priced_listings(data_dir)
        if row["rating"] is not None
    }
    sample = prices.scatter_sample(spark, data_dir).collect()
    for row in sample:
        assert all(
            row[name] == eligible[row.listing_id][name]
            for name in ("rating", "price", "category", "title")
        )
    for rating, size in Counter(row["rating"] for row in eligible.values()).items():
        stratum = [row for row in sample if row.rating == rating]
        assert (
            len({row.listing_id for row in stratum}) == len(stratum) == min(size, 200)
        )
        assert [row.weight for row in stratum] == pytest.approx(
            [size / len(stratum)] * len(stratum)
        )
        for column in ("price", "scraped_at"):
            population = sorted(
                row[column] for row in eligible.values() if row["rating"] == rating
            )
            sampled = sorted(eligible[row.listing_id][column] for row in stratum)
            cdf_diffs = (
                bisect_right(population, v) / size
                - bisect_right(sampled, v) / len(stratum)
                for v in population
            )
            assert max(map(abs, cdf_diffs)) < 0.2
    reversed_dir = write_tables(
        tmp_path,
        book_listings=[
            tuple(r.values()) for r in load(data_dir, "book_listings")[::-1]
        ],
    )
    assert_same_rows(prices.scatter_sample(spark, reversed_dir), sample)


def test_price_model_has_no_slope_if_ratings_are_constant_within_categories(
    spark, tmp_path
):
    books = [(10.0, 1, "a"), (50.0, 1, "a"), (7.0, 5, None)]
    rows = [
        (n, 1, "s", at(0), "t", price, rating, 1, category, "u")
        for n, (price, rating, category) in enumerate(books)
    ]
    predictions_df = prices.price_model(
        spark, write_tables(tmp_path, book_listings=rows)
    )
    expected = [
        (0, "a", 1, 10.0, 30.0, False),
        (1, "a", 1, 50.0, 30.0, True),
        (2, None, 5, 7.0, 7.0, False),
    ]
    assert_same_rows(predictions_df, expected)


def check_predictions(rows):
    training_labels = {row.label for row in rows if not row.held_out} - {None}
    assert all(row.predicted in (training_labels or {None}) for row in rows)
    assert all(row.held_out is False for row in rows if row.label is None)


def test_titles_are_labelled_with_majority_category(spark, data_dir):
    votes = defaultdict(Counter)
    for row in {
        row["listing_id"]: row for row in load(data_dir, "book_listings")
    }.values():
        votes[row["title"]].update(
            filter(None, [(row["category"] or "").strip().lower()])
        )
    votes.pop(None, None)
    rows = prices.category_from_title(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(title, *(most_common(votes[title], 1) or [None])) for title in votes],
    )
    check_predictions(rows)


def test_descriptions_are_labelled_with_mentioned_contract_type(spark, data_dir):
    first_ids = {}
    for row in sorted(
        load(data_dir, "job_postings"), key=lambda row: row["posting_id"]
    ):
        first_ids.setdefault(row["description"], row["posting_id"])
    types = ("Full-Time", "Part-Time", "Contract")
    labels = [
        (n, next((t for t in types if t.lower() in text.lower()), None))
        for text, n in first_ids.items()
        if text
    ]
    rows = jobs.contract_type_model(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], labels)
    check_predictions(rows)


def test_label_phrases_do_not_leak_into_features(spark, tmp_path):
    texts = [
        phrase + "." * n
        for n in range(60)
        for phrase in ("Full-Time", "PART-TIME", "contract")
    ]
    postings = [
        (n, 1, "b", at(0), "t", "c", "l", "", "", text) for n, text in enumerate(texts)
    ]
    rows = jobs.contract_type_model(
        spark, write_tables(tmp_path, job_postings=postings)
    ).collect()
    assert len({row.predicted for row in rows}) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("model", "floor"),
    [(prices.category_from_title, 0.4), (jobs.contract_type_model, 0.8)],
)
def test_classifiers_beat_majority_baseline_on_held_out_rows(
    spark, data_root, scale, model, floor, capsys
):
    labelled = [
        row
        for row in model(spark, str(data_root / scale)).collect()
        if row.label is not None
    ]
    held_out = [row for row in labelled if row.held_out]
    (majority_label,) = most_common(
        Counter(row.label for row in labelled if not row.held_out), 1
    )
    accuracy = share(row.predicted == row.label for row in held_out)
    assert 0.15 < len(held_out) / len(labelled) < 0.25
    assert accuracy >= max(
        floor, share(row.label == majority_label for row in held_out) + 0.2
    )
    assert f"Accuracy: {accuracy:.1%}" in capsys.readouterr().out


def test_saved_classifier_scores_new_texts(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(["tide"], "sea"), (["oven"], "food")], "words array<string>, label string"
    )
    WordClassifier.fit(train_df.limit(1)).saved_and_reloaded(str(tmp_path))
    WordClassifier.fit(train_df).saved_and_reloaded(str(tmp_path))
    texts_df = spark.createDataFrame(
        [(1, ["oven", "unseen"]), (2, ["tide"])], "id int, words array<string>"
    )
    suggestions_df = WordClassifier.load(str(tmp_path)).suggest(texts_df, 3)
    assert_same_rows(suggestions_df, [(1, ["food", "sea"]), (2, ["sea", "food"])])


def test_classifier_learns_high_cardinality_categories_from_rare_words(spark, tmp_path):
    listings = [
        (n, 1, "s", at(0), f"book a{n} b{n}", 1.0, 1, 1, f"category {n}", "u")
        for n in range(13_000)
    ]
    rows = prices.category_from_title(
        spark, write_tables(tmp_path, book_listings=listings)
    ).collect()
    check_predictions(rows)
    assert (
        len(rows) == 13_000
        and share(row.predicted == row.label for row in rows if not row.held_out)
        > 0.999
    )


def reference_suggestions(examples, texts, top_k):
    """Return the top-k labels for each text, scoring every label with standard complement naive Bayes."""
    counts = Counter(
        (label, word) for words, label in examples for word in {*words, None}
    )
    word_totals = Counter(word for _, word in counts.elements())
    label_totals = Counter(label for label, _ in counts.elements())

    def score_complement(words, label):
        denominator = word_totals.total() - label_totals[label] + len(word_totals)
        features = word_totals.keys() & {*(words or []), None}
        return round(
            math.fsum(
                math.log((word_totals[word] - counts[label, word] + 1) / denominator)
                for word in features
            ),
            10,
        )

    return [
        sorted(label_totals, key=lambda label: (score_complement(words, label), label))[
            :top_k
        ]
        for words in texts
    ]


@pytest.mark.parametrize("depth", [1, 128])
def test_suggestions_match_reference_classifier_at_any_depth(spark, distributed, depth):
    rng = random.Random(4)

    def sample_words(max_words):
        return [
            "hot",
            *(
                f"w{int(rng.paretovariate(0.4))}"
                for _ in range(rng.randint(0, max_words))
            ),
        ]

    examples = [
        (sample_words(9), f"label {int(rng.paretovariate(0.5))}") for _ in range(300)
    ]
    examples += [(["twin"], f"twin {n}") for n in range(9)]
    texts = [
        *(sample_words(12) for _ in range(150)),
        None,
        [],
        [None, "unseen"],
        ["twin"],
        ["twin"],
    ]
    model = WordClassifier.fit(
        spark.createDataFrame(examples, "words array<string>, label string")
    )
    suggestions_df = model.suggest(
        spark.createDataFrame(list(enumerate(texts)), "id int, words array<string>"),
        3,
        depth,
    )
    assert_same_rows(
        suggestions_df, enumerate(reference_suggestions(examples, texts, 3))
    )


def test_classifier_has_no_feature_collisions_and_does_not_collect_model(
    spark, monkeypatch
):
    train_df = spark.range(20_000).selectExpr(
        "array(concat('w', id)) AS words", "string(id % 2) AS label"
    )
    collected = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(type(train_df), "toArrow", None)
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    assert (
        WordClassifier.fit(train_df)
        .suggest(train_df, 1)
        .filter("suggested[0] = label")
        .count()
        == 20_000
    )
    assert sum(map(len, collected)) == 1


def load_text_tags(data_dir):
    """Return the minimum quote ID and tag set for each text, along with the 100 most frequent tags."""
    texts = {}
    for row in sorted(load(data_dir, "quote_records"), key=lambda row: row["quote_id"]):
        texts.setdefault(row["text"], (row["quote_id"], set()))[1].update(
            filter(None, row["tags"] or [])
        )
    texts.pop(None, None)
    return texts.values(), most_common(
        Counter(tag for _, tags in texts.values() for tag in tags), 100
    )


def test_suggests_three_distinct_vocabulary_tags_per_text(spark, data_dir):
    texts, vocabulary = load_text_tags(data_dir)
    rows = quotes.tag_suggestions(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, sorted(tags & set(vocabulary))) for n, tags in texts],
    )
    assert all(
        len(row.suggested) == len(set(row.suggested) & set(vocabulary)) == 3
        for row in rows
    )
    assert not any(row.held_out for row in rows if not row.labels)


@pytest.mark.parametrize("tags", [None, ["only"], ["one", "two"]])
def test_suggests_all_tags_when_vocabulary_is_small(spark, tmp_path, tags):
    rows = [
        (1, 1, "s", at(0), "", None, None, tags),
        (2, 1, "s", at(0), "untagged", None, None, None),
    ]
    suggestions = quotes.tag_suggestions(
        spark, write_tables(tmp_path, quote_records=rows)
    ).collect()
    assert [sorted(row.suggested) for row in suggestions] == [tags or []] * 2


def test_suggestions_beat_popularity_baseline_on_held_out_texts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    top_tags = set(load_text_tags(data_dir)[1][:3])
    held_out = quotes.tag_suggestions(spark, data_dir).filter("held_out").collect()
    hit_rate = share(bool(set(row.suggested) & set(row.labels)) for row in held_out)
    assert hit_rate >= share(bool(top_tags & set(row.labels)) for row in held_out) + 0.2


def build_author_vectors(data_dir):
    author_tags = [
        (row["author_name"], tag)
        for row in load(data_dir, "quote_records")
        for tag in set(row["tags"] or [])
        if tag and row["author_name"]
    ]
    features = most_common(Counter(tag for _, tag in author_tags), 100)
    counts = defaultdict(lambda: np.zeros(len(features)))
    for author, tag in author_tags:
        if tag in features:
            counts[author][features.index(tag)] += 1
    return {
        author: vector / np.linalg.norm(vector) for author, vector in counts.items()
    }, features


def test_authors_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    vectors, features = build_author_vectors(data_dir)
    rows = quotes.author_clusters(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.author_name for row in rows) == sorted(vectors)
    assert {row.cluster for row in rows} == set(range(8 if vectors else 0))
    centroids = {
        row.cluster: np.mean(
            [vectors[r[0]] for r in rows if r.cluster == row.cluster], axis=0
        )
        for row in rows
    }
    for author, cluster, distance in rows:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[author] - centroids[cluster]), abs=1e-9
        )
        assert (
            distance
            <= min(
                np.linalg.norm(vectors[author] - centroid)
                for centroid in centroids.values()
            )
            + 0.01
        )
    for saved in pq.read_table(tmp_path / "cluster_centres").to_pylist():
        assert saved["features"] == features
        assert saved["centre"] == pytest.approx(centroids[saved["cluster"]])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_explain_at_least_20_percent_of_variance(spark, data_root, scale):
    vectors = np.array(list(build_author_vectors(str(data_root / scale))[0].values()))
    inertia = sum(
        row.distance**2
        for row in quotes.author_clusters(spark, str(data_root / scale)).collect()
    )
    assert inertia <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_vectors_form_separate_clusters(spark, distinct):
    vectors = [([1.0, 0.0],)] * 200 + [([1.0, 4.0**-n],) for n in range(1, distinct)]
    assignments_df, _ = cluster_vectors(
        spark.createDataFrame(vectors, "vector array<double>"), 8
    )
    rows = assignments_df.collect()
    assert len({row.cluster for row in rows}) == distinct
    assert max(row.distance for row in rows) < 1e-12
