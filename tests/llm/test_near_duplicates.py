import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import near_duplicates
from crawlframe.llm.components import find_connected_components
from crawlframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from crawlframe.llm.shingles import SimilarityConfig
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_text, split_words
from tests.support import assert_same_rows


def get_shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs), brute_force_near_duplicates(EDGE_CASE_ROWS, 80)
    )


def test_clusters_near_threshold_match_brute_force(spark, distributed):
    rng = random.Random(7)
    descendants = [random_text("tree", 150)]
    for _ in range(150):
        descendants.append(
            apply_random_edits(rng.choice(descendants), rng, rng.randint(1, 3))
        )
    siblings = [
        apply_random_edits(random_text("star", 200), rng, rng.randint(0, 5))
        for _ in range(150)
    ]
    templated = [
        f"{random_text('template', 80)} {random_text(i // 2, 14)} {i}"
        for i in range(60)
    ]
    # A Jaccard similarity of 17/20 is exactly at the 85% threshold; 84/99 is just below it.
    borderline = [
        make_numbered_words(0, 24),
        make_numbered_words(0, 21),
        make_numbered_words(100, 203),
        make_numbered_words(100, 188),
    ]
    texts = descendants + siblings + templated + borderline
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_near_duplicates(rows, 85)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    assert_same_rows(
        find_near_duplicates(
            create_df(spark, rows), SimilarityConfig(85), cell_shingles=30_000
        ),
        expected,
    )


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    comparisons = []
    original_confirmed_links = near_duplicates._confirmed_links

    def count_comparisons(candidates_df, *args):
        pair_counts_df = candidates_df.groupBy("pivot").agg(
            (F.count_if("left") * F.count_if("right")).alias("pairs")
        )
        comparisons[-1] += pair_counts_df.agg(F.sum("pairs")).first()[0]
        return original_confirmed_links(candidates_df, *args)

    def make_page(page_id):
        return " ".join(
            [make_numbered_words(0, 160), *(f"own{page_id}x{i}" for i in range(30))]
        )

    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_comparisons)
    for size in (2000, 10_000):
        comparisons.append(0)
        duplicate_rows = [
            (size + i, f"{make_page(i)} again") for i in range(0, size, 50)
        ]
        result = find_near_duplicates(
            create_df(
                spark, [*((i, make_page(i)) for i in range(size)), *duplicate_rows]
            )
        )
        assert_same_rows(
            result.filter("NOT kept").select("doc_id", "component_id"),
            [(n, n - size) for n, _ in duplicate_rows],
        )
    print("comparisons", comparisons)
    assert (
        comparisons[1] < 7 * comparisons[0]
        and comparisons[1] < 2 * SimilarityConfig().twin_bands * 10_000
    )


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in set(EDGE_CASE_ROWS) if row[0] != 5],
    )


def test_min_and_max_hashes_estimate_jaccard_similarity():
    config = SimilarityConfig(percent=50)
    signatures = config.signatures(
        *config.sets(
            pa.array([make_numbered_words(0, 304), make_numbered_words(100, 404)])
        )
    )
    assert np.allclose(
        (signatures[..., 0] == signatures[..., 1]).mean(1), 200 / 400, atol=0.04
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_bands_meet_target_false_negative_rate(percent):
    config = SimilarityConfig(percent)
    assert (1 - (percent / 100) ** config.band_rows) ** (
        2 * config.twin_bands
    ) <= config.miss_rate


def test_connected_components_span_multiple_tasks(spark):
    path_edges = [(i, i + 1) for i in range(300)]
    star_edges = [(1000 + i, 1500) for i in range(200)]
    edges_df = create_df(
        spark,
        [*path_edges, *star_edges, *star_edges, (-5, -5), (-2, -1)],
        "node long, neighbour long",
    )
    expected = (
        [(n, 0) for n in range(301)]
        + [(n, 1000) for n in (*range(1000, 1200), 1500)]
        + [(-2, -2), (-1, -2)]
    )
    assert_same_rows(find_connected_components(edges_df, links_per_task=120), expected)
