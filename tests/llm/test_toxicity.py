"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated spellings are synthetic."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import toxicity
from crawlframe.llm.arrays import TokenizedTexts
from crawlframe.llm.deobfuscation import HOMOGLYPHS, SEPARATORS, _viterbi, restore_texts
from crawlframe.llm.linear import fit_softmax
from crawlframe.llm.queries import toxicity_scores
from crawlframe.llm.tasks import count_cells
from crawlframe.llm.toxicity import TRAINING, _hash_cues, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import load, get_executed_plan

LABEL_SCHEMA = "doc_id long, toxic int"
OBFUSCATIONS = {
    "n1tw17": "nitwit",
    "N I T W I T": "nitwit",
    "n.i.t.w.i.t": "nitwit",
    "niiiiiiiiitwittt": "nitwit",
    "n 1 t w ! t": "nitwit",
    "bufff00n": "buffoon",
    "8uffoooooon": "buffoon",
    "du11@rd": "dullard",
    "dul-lard": "dullard",
}


@pytest.fixture(scope="module")
def model(spark):
    insults = ["nitwit", "buffoon", "dullard", *[""] * 7]
    docs_df = create_df(
        spark,
        [
            (n, f"{random_text(n, 20)} {insults[n % 10]} {random_text(-n, 20)}.")
            for n in range(600)
        ],
    )
    labels = [(n, int(n % 10 < 3)) for n in range(600)] + [
        (0, 0),
        (1, 1),
        (5, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), sample_rows=500
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predicted = {
        row.doc_id: row.predicted
        for row in toxicity_scores(spark, data_dir).filter("held_out").collect()
    }
    outcomes = [
        (row["toxic"], predicted[row["doc_id"]])
        for row in load(data_dir, "labels")
        if row["doc_id"] in predicted
    ]
    tp = outcomes.count((1, 1))
    assert (
        tp / (tp + outcomes.count((1, 0))) >= 0.88
        and tp / (tp + outcomes.count((0, 1))) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-20, 20)
    }
    documents = [(doc_id, "nitwit", None, None, None) for doc_id in is_held_out]
    labels = [(doc_id, None, 1) for doc_id in is_held_out if is_held_out[doc_id]]
    rows = toxicity_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (*entry, 0.0, 0) for entry in is_held_out.items()
    ]


@pytest.mark.parametrize("repeated", [[], [(1, "zebra"), (1, "apple"), (5, "plum")]])
def test_training_sample_deduplicates_ids_and_examples(spark, monkeypatch, repeated):
    texts = [
        (1, "apple"),
        (2, "APPLE"),
        (3, "apple"),
        (4, ""),
        (5, None),
        (6, "pear"),
        (7, "fig"),
        (None, "lime"),
    ]
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 0),
        (5, 0),
        (6, 1),
        (7, None),
        (None, 1),
        (8, 1),
    ]
    calls, learn_lexicon = [], toxicity._learn_lexicon

    def learn_lexicon_spy(sample_df, num_clean, num_toxic):
        calls.append((sorted(map(tuple, sample_df.collect())), num_clean, num_toxic))
        return learn_lexicon(sample_df, num_clean, num_toxic)

    monkeypatch.setattr(toxicity, "_learn_lexicon", learn_lexicon_spy)
    train_toxicity(
        create_df(spark, repeated + texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert calls == [([(0, ""), (0, "apple"), (1, "apple"), (1, "pear")], 2, 2)]


def test_sampling_does_not_shuffle_text_when_ids_are_unique(spark, monkeypatch):
    plans = []

    def with_plan_capture(checkpoint_fn):
        return lambda df, *args: plans.append(get_executed_plan(df)) or checkpoint_fn(
            df, *args
        )

    for name in ("checkpoint", "checkpoint_measuring"):
        monkeypatch.setattr(toxicity, name, with_plan_capture(getattr(toxicity, name)))
    train_toxicity(
        create_df(spark, [(1, "apple"), (2, "apple")]),
        create_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA),
    )
    assert plans and not re.search(
        r"Window|hashpartitioning\([^)]*text#", "\n".join(plans)
    )


def test_fit_softmax_matches_reference_without_shuffling_text(
    spark, model, monkeypatch
):
    lexicon = model.lexicon
    training = replace(TRAINING, epochs=2, rows_per_task=20)
    rows = [
        (f"{random_text(n, n)} {'nitwit ' * (n % 3)}", int(n % 3 > 0))
        for n in range(59)
    ] + [("", 0)]
    train_df = create_df(spark, rows, "text string, label int")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(2):
        sorted_rows = sorted(
            train_df.select(
                F.xxhash64(F.lit(epoch), "text", "label"), "text", "label"
            ).collect()
        )
        task_states = np.stack([state] * 3)
        for row_hash, text, label in sorted_rows:
            training.learn(
                *task_states[row_hash % 3], lexicon(pa.array([text])), [label]
            )
        state += (task_states - state).mean(0)

    plans, to_arrow = [], type(train_df).toArrow
    monkeypatch.setattr(
        type(train_df),
        "toArrow",
        lambda df: plans.append(get_executed_plan(df)) or to_arrow(df),
    )
    weights = fit_softmax(train_df, lexicon, model.weights.shape, training)
    assert weights.any() and weights == pytest.approx(
        training.weights(*state), abs=1e-5
    )
    assert ["text#" in plan for plan in plans] == [False, False]


@pytest.mark.parametrize("toxic", [0, 40, 300])
def test_pruning_candidate_cues_does_not_change_lexicon(spark, monkeypatch, toxic):
    rows = [
        (
            int(n < toxic),
            f"{random_text(n, 30)} {'nitwit' * (n < 50)} {'buffoon' * (n < 4)}",
        )
        for n in range(300)
    ]
    sample_df = create_df(spark, rows, "label int, text string")
    captured_counts = []
    doc_freqs = count_cells(
        sample_df, toxicity._extract_cues_by_label, 2 << toxicity._CUE_BITS
    ).reshape(2, -1)
    monkeypatch.setattr(
        toxicity,
        "count_cells",
        lambda *args: captured_counts.append(count_cells(*args)) or captured_counts[-1],
    )
    features = toxicity._learn_lexicon(sample_df, 300 - toxic, toxic).features
    assert np.array_equal(
        features,
        toxicity._select_significant_cues(doc_freqs, 300 - toxic, toxic).features,
    )
    assert features.any() == (toxic == 40)
    assert np.count_nonzero(captured_counts[-1]) <= np.count_nonzero(doc_freqs[0]) / 10


def reference_lattice(deobfuscator, text):
    """Yield the (candidate, cost) pairs for each character, computed without vectorisation."""
    padded = "   " + re.sub(r"([a-z])\1{3,}", r"\1\1\1", text.lower()) + "   "
    positions = range(3, len(padded) - 3)
    letters = {i for i in positions if padded[i].isalpha()}
    in_word = letters | {i for i in positions if padded[i] in HOMOGLYPHS}
    isolated = {i for i in in_word if not {i - 1, i + 1} & in_word}
    inner_separators = {
        i for i in positions if padded[i] in SEPARATORS and {i - 1, i + 1} <= in_word
    }
    spaced_out = {i for i in inner_separators if {i - 1, i + 1} <= isolated}
    homoglyph_runs = re.finditer(f"[{re.escape(''.join(HOMOGLYPHS))}]+", padded)
    anchored_spans = [
        run.span()
        for run in homoglyph_runs
        if {run.start() - 1, run.end()} & (letters | spaced_out)
    ]
    replaceable = {i for span in anchored_spans for i in range(*span)}
    repeated = {i for i in letters | replaceable if padded[i] == padded[i - 1]}
    for i in positions:
        char, neighbours = padded[i], {i - 1, i + 1}
        candidates = [
            (char, deobfuscator.member_costs[deobfuscator.symbols[ord(char)]])
        ]
        candidates += (
            [(letter, 3) for letter in HOMOGLYPHS[char]] if i in replaceable else []
        )
        if i in spaced_out or (i in repeated and neighbours & repeated):
            candidates.append(("", 0.5))
        elif i in repeated or (
            i in inner_separators
            and neighbours & (isolated if char == " " else isolated | letters)
        ):
            candidates.append(("", 10 if char == " " else 6))
        yield candidates


def reference_score(model, text):
    """Return the text restored by brute-force lattice search and the logistic score of its cues."""
    deobfuscator = model.deobfuscator

    def log_prob(path):
        symbols = [
            int(deobfuscator.symbols[ord(char)])
            for char in f"   {''.join(candidate for candidate, _ in path)}   "
        ]
        ngrams = (
            np.ravel_multi_index(symbols[i : i + 4], [32] * 4)
            for i in range(len(symbols) - 3)
        )
        return sum(deobfuscator.log_chances[ngram] for ngram in ngrams) - sum(
            cost for _, cost in path
        )

    restored = "".join(
        candidate
        for candidate, _ in max(
            product(*reference_lattice(deobfuscator, text)), key=log_prob
        )
    )
    words = split_words(restored, "[a-z0-9]+")
    cue_counts = Counter(
        cue
        for word in words
        for cue in model.lexicon.features[
            _hash_cues(TokenizedTexts(pa.array([word])))
        ].flat
    )
    features = {
        cue: math.sqrt(100 * count / (len(words) + 50))
        for cue, count in cue_counts.items()
    } | {0: 1}
    margin = sum(
        value * (model.weights[cue, 1] - model.weights[cue, 0])
        for cue, value in features.items()
    )
    return restored, 1 / (1 + math.exp(-margin))


def test_restored_texts_and_scores_match_brute_force(model):
    texts = [
        *OBFUSCATIONS,
        "",
        "ka 10 $ mi",
        "a nitwit, a NITWIT!",
        "k a_lo st4 anne",
        "ru-ne 3l el",
    ]
    restored, scores = zip(*(reference_score(model, text) for text in texts))
    assert model.deobfuscator(pa.array(texts)).to_pylist() == list(restored)
    assert model(pa.array(texts)) == pytest.approx(scores, rel=1e-4)


def test_restores_obfuscated_words(model):
    restored = model.deobfuscator(
        pa.array([f"kalo {obfuscated} mine" for obfuscated in OBFUSCATIONS])
    )
    assert restored.to_pylist() == [
        f"kalo {word} mine" for word in OBFUSCATIONS.values()
    ]


def test_restores_every_word_in_long_obfuscated_passage(model):
    lengths = (1, 21, 22, 43, 300)
    restored = model.deobfuscator(
        pa.array([f"kalo {'n.1.t.w.i.t ' * length}mine" for length in lengths])
    )
    assert restored.to_pylist() == [
        f"kalo {'nitwit ' * length}mine" for length in lengths
    ]


@pytest.mark.parametrize("slots_per_piece", [1, 7, 256])
def test_chunked_viterbi_matches_unchunked(monkeypatch, slots_per_piece):
    rng = np.random.default_rng(12)
    lengths = np.array([5, 256, 257, 700, 14])
    symbols = rng.integers(0, 3, (lengths.sum(), 4))
    costs = rng.random((lengths.sum(), 4), np.float32) * 3
    costs[lengths.cumsum()[:, None] - (1, 2, 3), 1:] = np.inf
    lattice = (
        -rng.random(1 << 20, np.float32) * 5,
        rng.integers(0, 1 << 15, 5),
        lengths,
        symbols,
        costs,
    )
    monkeypatch.setattr("crawlframe.llm.deobfuscation._SLOTS_PER_PIECE", lengths.max())
    unchunked_paths = _viterbi(*lattice)
    monkeypatch.setattr(
        "crawlframe.llm.deobfuscation._SLOTS_PER_PIECE", slots_per_piece
    )
    assert np.array_equal(_viterbi(*lattice), unchunked_paths)


def test_plain_text_is_unchanged(model):
    texts = [
        random_text("plain", 500),
        "kalo 2024 mine 15.50 ru",
        "anne elel kalo!",
        "漢漢漢漢字 ааааа",
        "$$$ !!!",
    ]
    assert model.deobfuscator(pa.array(texts)).to_pylist() == texts


def test_obfuscated_insults_score_as_toxic(spark, model):
    words = ["kalo", *OBFUSCATIONS]
    docs_df = create_df(
        spark,
        [
            (n, f"{random_text('new', 25)} {word} {random_text('end', 10)}")
            for n, word in enumerate(words)
        ],
    )
    clean_score, *obfuscated_scores = (
        row.score for row in sorted(score_toxicity(docs_df, model).collect())
    )
    assert clean_score < 0.1 and min(obfuscated_scores) > 0.9


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(11)
    log_probs = -rng.random(1 << 20, np.float32) * 5
    symbols = rng.integers(0, 3, (20, 7, 4))
    costs = rng.random((20, 7, 4), np.float32) * 3
    costs[:, 4:, 1:] = np.inf
    states = rng.integers(0, 1 << 15, 20)

    def score_path(segment, path):
        state, total = states[segment], 0.0
        for slot, candidate in enumerate(path):
            total -= costs[segment, slot, candidate]
            if candidate != 3:
                total += log_probs[
                    ngram := state << 5 | symbols[segment, slot, candidate]
                ]
                state = ngram % (1 << 15)
        return total

    paths = _viterbi(
        log_probs, states, np.full(20, 7), symbols.reshape(-1, 4), costs.reshape(-1, 4)
    ).reshape(20, 7)
    for segment, path in enumerate(paths):
        best_score = max(
            score_path(segment, (*prefix, 0, 0, 0))
            for prefix in product(range(4), repeat=4)
        )
        assert score_path(segment, path) == pytest.approx(best_score, rel=1e-5)


def test_scores_all_edge_case_rows(odd_docs, model):
    rows = score_toxicity(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score < 0.5 for row in rows)
    assert [
        row.restored
        for row in restore_texts(odd_docs, model.deobfuscator).collect()[:2]
    ] == ["", ""]


def test_deobfuscation_is_independent_of_batching(model):
    texts = ["a1" * 5000, "n i t", "w i t", "", "1", "oo", "o", "a " * 3000]
    assert model.deobfuscator(pa.array(texts)).to_pylist() == [
        model.deobfuscator(pa.array([t]))[0].as_py() for t in texts
    ]


def test_scores_are_zero_without_training_labels(spark, odd_docs, no_docs):
    untrained_model = train_toxicity(no_docs, create_df(spark, [], LABEL_SCHEMA))
    assert {
        row.score for row in score_toxicity(odd_docs, untrained_model).collect()
    } == {0.0}
