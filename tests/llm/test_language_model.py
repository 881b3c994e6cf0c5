import math
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from crawlframe.llm import array_files
from crawlframe.llm.language_model import (
    DISCOUNTS,
    load_language_model,
    score_texts,
    train_language_model,
)
from crawlframe.llm.ngram_trie import (
    COST_UNIT,
    Shard,
    Trie,
    mapped_trie,
    quantise,
    save_trie,
)
from crawlframe.llm.ngram_vocabulary import (
    COMMON_WORDS,
    Vocabulary,
    estimate_oov_vocabulary_size,
    hash_tokens,
)
from crawlframe.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows


def quantised_log_prob(probability):
    return -(round(math.sqrt(-math.log10(probability) / COST_UNIT)) ** 2) * COST_UNIT


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model, keyed by unhashed words."""

    def __init__(self, texts):
        self.words = Counter(
            word for text in texts for word in [*split_words(text), None]
        )
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.trigrams(text)
            for start in range(3)
        )
        self.totals, self.kinds = Counter(), Counter(ngram[:-1] for ngram in self.grams)
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count
        self.unseen = list(self.words.values()).count(1) + 1
        self.unknown = self.unseen / estimate_oov_vocabulary_size(len(self.words))

    def trigrams(self, text):
        words = [None, None, *split_words(text), None]
        return zip(words, words[1:], words[2:])

    def backoff(self, context):
        return (
            DISCOUNTS[len(context) - 1] * self.kinds[context] / self.totals[context]
            if self.kinds[context]
            else 1
        )

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.grams[ngram] or self.unknown) / (self.totals[()] + self.unseen)
        discounted_prob = (self.grams[ngram] - DISCOUNTS[len(ngram) - 2]) / self.totals[
            ngram[:-1]
        ]
        return discounted_prob + self.backoff(ngram[:-1]) * self.chance(ngram[1:])

    def log_chance(self, ngram):
        if len(ngram) == 1 or self.grams[ngram]:
            return quantised_log_prob(self.chance(ngram))
        return quantised_log_prob(self.backoff(ngram[:-1])) + self.log_chance(ngram[1:])

    def row(self, doc_id, text):
        counts = [self.words[word] for word in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (self.totals[()] + len(self.words) + 1))
            for count in counts
        )
        score = sum(map(self.log_chance, self.trigrams(text)))
        return (
            doc_id,
            len(counts),
            sum(count > 0 for count in counts),
            base_score,
            score,
        )


def find_hash_collisions():
    """Return two pairs of distinct words whose hashes would collide if reduced to 21 bits."""
    words = [f"w{index}" for index in range(8000)]
    first_by_hash = {}
    reduced_hashes = (
        hash_tokens(pa.array([" ".join(words)]))[1] % (2**21 - 1)
    ).tolist()
    pairs = [
        (first_by_hash[word_hash], word)
        for word, word_hash in zip(words, reduced_hashes)
        if first_by_hash.setdefault(word_hash, word) != word
    ]
    return pairs[:2]


@pytest.mark.parametrize("tokens_per_shard", [10**6, 400])
def test_scores_match_reference_regardless_of_sharding(
    spark, odd_docs, tokens_per_shard, tmp_path
):
    (frequent, rare), (known, unseen) = find_hash_collisions()
    texts = [random_text(seed, 60, "ka lo mi") for seed in range(80)] + [
        "la " * 900,
        f"{frequent} {rare} {frequent} {known}",
        None,
    ] * 2
    train_language_model(
        create_df(spark, list(enumerate(texts))),
        str(tmp_path / "a model"),
        tokens_per_shard=tokens_per_shard,
    )
    model = load_language_model(spark, str(tmp_path / "a model"))
    assert (
        model.has_split_roots
        == (len(list(tmp_path.glob("*/tries/*.arrow"))) > 10)
        == (tokens_per_shard == 400)
    )

    extra_rows = list(
        enumerate(
            [
                *texts[:5],
                random_text("new", 300, "ka lo mi la"),
                f"ka la {rare} {unseen} {frequent} la lo",
            ],
            100,
        )
    )
    docs = odd_docs.unionByName(create_df(spark, extra_rows), allowMissingColumns=True)
    reference = ReferenceModel(texts)
    assert_same_rows(
        score_texts(docs, model),
        [reference.row(*row) for row in {*EDGE_CASE_ROWS, *extra_rows}],
    )


def test_words_with_partial_hash_collisions_do_not_share_contexts(spark):
    (original, colliding), (known, unseen) = find_hash_collisions()
    texts = [
        f"ka {original} lo",
        f"mi {colliding} ne",
        "mi third ne",
        f"ka {known} lo",
    ] * 5
    model = train_language_model(create_df(spark, list(enumerate(texts))))
    docs = create_df(
        spark,
        list(
            enumerate(f"ka {word} lo" for word in (colliding, "third", unseen, "new"))
        ),
    )
    scores = [row.score for row in sorted(score_texts(docs, model).collect())]
    assert scores[0] == scores[1] and scores[2] == scores[3]


@pytest.mark.parametrize(
    ("common_words", "tokens_per_shard"), [(0, 300), (12, 300), (40, 10**6)]
)
def test_non_broadcast_words_keep_distinct_contexts(
    spark, common_words, tokens_per_shard, tmp_path
):
    texts = [random_text(seed, 60, "ka lo mi") for seed in range(40)] + [
        "la " * 900,
        "la once la twice la twice",
        None,
    ]
    train_language_model(
        create_df(spark, list(enumerate(texts))),
        str(tmp_path),
        DISCOUNTS,
        tokens_per_shard,
        common_words,
    )
    model = load_language_model(spark, str(tmp_path))
    reference = ReferenceModel(texts)
    assert len(model.vocabulary.value.counts) <= common_words + 2 < model.words

    unseen_text = " ".join(f"la new{index} once twice" for index in range(100))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, random_text("new", 300, "ka lo mi la"), unseen_text], 100),
    ]
    assert_same_rows(
        score_texts(create_df(spark, rows), model),
        [reference.row(*row) for row in set(rows)],
    )


def test_frequent_words_and_bigrams_are_split_over_shards_of_bounded_size(
    spark, tmp_path
):
    texts = [f"u{index} of the w{index % 700} the" for index in range(1000)] + [
        None
    ] * 300
    docs = create_df(spark, list(enumerate(texts)))
    reference = ReferenceModel(texts)
    model = train_language_model(
        docs, str(tmp_path), tokens_per_shard=100, common_words=5
    )
    for path in tmp_path.glob("tries/*.arrow"):
        with mapped_trie(str(path), Shard) as shard:
            levels = (
                shard.trie.follower_chances,
                shard.trie.context_backoffs,
                shard.trie.third_chances,
            )
            assert max(map(len, levels)) < 150
    rows = list(
        enumerate(
            [
                *texts[:40],
                None,
                "the",
                "of the of the the",
                "new of the new",
                "u5 the of w7 of the w9",
            ]
        )
    )
    assert_same_rows(
        score_texts(create_df(spark, rows), model),
        [reference.row(*row) for row in rows],
    )


@pytest.mark.parametrize("words", [1, 100_000, 5_000_000])
def test_oov_word_costs_more_than_word_seen_once(spark, words):
    counts = spark.range(words).selectExpr(
        "id AS word", "bigint(NULL) AS follower", "1L AS count"
    )
    oov_cost, singleton_cost = quantise(
        Vocabulary(counts, 10**6, COMMON_WORDS).unigrams(np.array([0, 1]))
    )
    assert oov_cost > singleton_cost


def test_query_trains_on_all_but_held_out_documents(spark, tmp_path):
    texts = dict(
        enumerate(
            [random_text(seed, seed, "ka lo mi") for seed in range(60)] + [None] * 9,
            -20,
        )
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    )
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            token_count,
            known_count,
            reference.words.total(),
            base_score,
            score,
            10 ** (-score / token_count),
        )
        for doc_id, token_count, known_count, base_score, score in (
            reference.row(*row) for row in texts.items()
        )
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in texts.items()]
    )
    assert_same_rows(language_model_scores(spark, data_dir), expected)


def test_trie_distinguishes_large_word_ids():
    ids, counts = np.unique(
        np.random.default_rng(3).integers(1, 9, (300, 3)), axis=0, return_counts=True
    )
    query_ids = np.indices((8, 8, 8)).reshape(3, -1) + 1
    unigrams = np.full(2**22 + 1, 1 / 8)
    small_id_costs, large_id_costs = (
        Trie.of(ids * scale, counts, unigrams, DISCOUNTS).costs(
            *query_ids * scale, quantise(unigrams)
        )
        for scale in (1, 2**19)
    )
    assert np.array_equal(small_id_costs, large_id_costs)


def test_model_trained_on_empty_corpus_scores_texts(spark, no_docs):
    rows = [(1, "ka lo"), (2, None)]
    assert_same_rows(
        score_texts(create_df(spark, rows), train_language_model(no_docs)),
        [ReferenceModel([]).row(*r) for r in rows],
    )


def test_word_order_affects_score(spark):
    sentences = [
        f"the {animal} sat on the {thing}"
        for animal in ("cat", "dog", "hen")
        for thing in ("mat", "box")
    ]
    model = train_language_model(create_df(spark, list(enumerate(sentences[:-1]))))
    fluent, shuffled = sorted(
        score_texts(
            create_df(spark, [(1, sentences[-1]), (2, "box the on hen the sat")]), model
        ).collect()
    )
    assert (
        fluent.base_score == pytest.approx(shuffled.base_score)
        and fluent.score > fluent.base_score > shuffled.score
    )


@pytest.mark.parametrize("remote", [False, True])
def test_memory_mapped_trie_probabilities_sum_to_one(tmp_path, remote):
    keys, counts = np.unique(
        np.random.default_rng(2).zipf(1.5, (5000, 3)) % 30 + 1,
        axis=0,
        return_counts=True,
    )
    unigrams = np.append(1, np.full(30, 1 / 30))
    words = np.arange(1, 31)
    filesystem = (
        SubTreeFileSystem("/", LocalFileSystem()) if remote else LocalFileSystem()
    )
    with mock.patch.object(
        array_files,
        "_locate",
        return_value=(filesystem, str(tmp_path / "trie").lstrip("/" * remote)),
    ):
        save_trie(Trie.of(keys, counts, unigrams, DISCOUNTS), "anywhere")
        with mapped_trie("anywhere") as trie:
            assert not trie.thirds.labels.highs.flags.writeable
            for root_id, preceding_id in ((2, 2), (3, 25), (30, 2), (7, 999)):
                costs = trie.costs(
                    np.full(30, root_id),
                    np.full(30, preceding_id),
                    words,
                    quantise(unigrams),
                )
                assert np.sum(10 ** (-costs * COST_UNIT)) == pytest.approx(1, abs=0.05)
