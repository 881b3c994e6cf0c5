import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import dual_tree
from crawlframe.llm.arrays import sizes_to_offsets
from crawlframe.llm.dual_tree import ItemTree
from crawlframe.llm.lexical_search import Bm25, CorpusStatistics, rank_documents
from crawlframe.llm.linear import SparseRows
from crawlframe.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force_bm25(docs, items, top_k=20, k1=12, b=25):
    doc_term_freqs = [
        (doc_id, Counter(split_words(text, TERM_PATTERN)))
        for doc_id, text in docs
        if split_words(text, TERM_PATTERN)
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        scores, terms = [], split_words(text, TERM_PATTERN)
        for doc_id, tf in doc_term_freqs:
            norm = 100 - b + b * tf.total() * len(doc_term_freqs) // total_length
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in terms
                if t in tf
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top_k], 1):
            yield item_id, rank, doc_id, -score


def to_sparse_rows(matrix):
    return SparseRows(
        sizes_to_offsets(np.count_nonzero(matrix, 1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


def search(items, documents, top_k, shards):
    """Search all document shards, check the results against brute-force dot products, and return the tree."""
    tree = ItemTree(to_sparse_rows(items), top_k, tie_breakers=1)
    for shard in np.array_split(
        np.random.default_rng(0).permutation(len(documents)), shards
    ):
        tree.meet(to_sparse_rows(documents[shard]), shard[:, None])
    expected = [
        [item, scores[document], document]
        for item, scores in enumerate((items.astype(float) @ documents.T).astype(int))
        for document in np.argsort(-scores, kind="stable")[:top_k]
        if scores[document]
    ]
    assert tree.best.tolist() == expected
    return tree


@pytest.mark.parametrize(
    ("item_count", "document_count"), [(1, 1), (1, 700), (5, 3), (70, 1), (67, 1030)]
)
@pytest.mark.parametrize("cells", [1 << 23, 200])
def test_dual_tree_finds_top_k_dot_products_with_many_ties(
    item_count, document_count, cells, monkeypatch
):
    monkeypatch.setattr(dual_tree, "_TREE_CELLS", cells)
    rng = np.random.default_rng(item_count)
    items, documents = (
        rng.integers(-12, 3, (count, 30)).clip(0)
        for count in (item_count, document_count)
    )
    search(items, documents, 7, shards=min(3, document_count))


def test_bounds_prune_most_pairs_in_topic_clustered_corpus():
    rng = np.random.default_rng(1)

    def make_topic_vectors(count):
        topic_mask = np.arange(400) // 20 == rng.integers(0, 20, (count, 1))
        return topic_mask * rng.integers(-50, 100, (count, 400)).clip(0) + (
            rng.random((count, 400)) < 0.02
        )

    same_topic_pairs = 200 * 8000 / 20
    assert (
        search(make_topic_vectors(200), make_topic_vectors(8000), 5, shards=4).scored
        < 1.25 * same_topic_pairs
    )


@pytest.mark.parametrize(
    ("block_bytes", "scoring"), [(10**6, Bm25()), (1500, Bm25(20, 75))]
)
def test_rankings_match_brute_force(spark, block_bytes, scoring):
    rng = random.Random(5)
    texts = [random_text(i, rng.randint(1, 120)) for i in range(600)] + [
        random_text("copied", 40)
    ] * 300
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    items = [
        *((i, random_text(-i, i)) for i in range(30)),
        (99, random_text("copied", 8).upper()),
    ]
    input_dfs = create_df(spark, docs).repartition(3), create_df(
        spark, items, SCHEMAS["benchmark"]
    )
    expected = brute_force_bm25(docs, items, 20, scoring.k1_tenths, scoring.b_percent)
    assert_same_rows(
        rank_documents(*input_dfs, scoring=scoring, block_bytes=block_bytes), expected
    )


def test_chunked_ranking_scans_corpus_twice_and_preserves_ties(spark):
    rng = random.Random(8)
    rows_read = spark.sparkContext.accumulator(0)
    docs = [
        (doc_id, random_text(rng.randrange(40), 30))
        for doc_id in rng.sample(range(999), 400)
    ]
    items = [*((i, random_text(-i, 12)) for i in range(24)), (99, "unheard-of " * 60)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_df(spark, docs).coalesce(2)
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    items_df = create_df(spark, items, SCHEMAS["benchmark"])
    ranked_df = rank_documents(
        instrumented_df, items_df, 3, block_bytes=500, stretch_bytes=12_000
    )
    assert_same_rows(ranked_df, brute_force_bm25(docs, items, 3))
    assert rows_read.value == 2 * len(docs)


def test_edge_case_documents_and_items_match_brute_force(spark, odd_docs):
    items = [
        *((f"item {n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[("twice", "one ka")] * 2,
    ]
    items += [("twice", "la la four"), (None, random_text("no id", 30)), (None, "é É")]
    items_df = create_df(spark, items, "item_id string, text string").withColumns(
        {"block": F.lit(1), "doc_id": F.lit(2)}
    )
    assert_same_rows(
        rank_documents(odd_docs, items_df, 3),
        brute_force_bm25(EDGE_CASE_ROWS, items, 3),
    )


def test_tie_break_sorts_null_id_last(spark):
    docs = create_df(
        spark, [(None, "ka"), (2**63 - 1, "ka"), (0, "ka"), (-(2**63), "ka"), (5, "lo")]
    )
    ranked_df = rank_documents(
        docs.coalesce(1), create_df(spark, [(1, "ka")], SCHEMAS["benchmark"]), 3
    )
    assert [row.doc_id for row in sorted(ranked_df.collect())] == [
        -(2**63),
        0,
        2**63 - 1,
    ]


def test_ranking_is_empty_without_positive_scores(spark, odd_docs, no_docs):
    items_df = create_df(spark, [(1, "everywhere")], SCHEMAS["benchmark"])
    assert (
        rank_documents(no_docs, items_df).isEmpty()
        and rank_documents(odd_docs, items_df.limit(0)).isEmpty()
    )
    assert rank_documents(
        create_df(spark, [(i, "everywhere") for i in range(600)]), items_df
    ).isEmpty()


def test_long_document_in_large_corpus_does_not_overflow():
    corpus_stats = CorpusStatistics(10**11, 10**14, np.array([1]))
    impacts = Bm25().impacts(
        to_sparse_rows(np.array([[10**6]])), np.array([10**8]), corpus_stats
    )
    assert impacts.values.tolist() == [10**15 // (10**9 + 12 * (75 + 25 * 10**5))]
