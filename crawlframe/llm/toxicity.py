"""Toxicity scoring that is robust to obfuscated spelling: texts are deobfuscated before their words are scored.

The scorer learns its own lexicon. A *cue* is a word or stem that is far more common in toxic examples than in clean
ones. A logistic regression scores each text from the density of each cue.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import digest
from crawlframe.llm.arrays import (
    GOLDEN_RATIO,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    offsets_to_row_indices,
    run_length_encode,
)
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.deobfuscation import Deobfuscator, train_deobfuscator
from crawlframe.llm.linear import FtrlParams, SparseRows, fit_softmax, softmax
from crawlframe.llm.tasks import count_cells, iter_chunks, map_texts, share
from crawlframe.operators.ordering import top_n_rows, top_per_group
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

SAMPLE_ROWS = 30_000
TRAINING = FtrlParams(alpha=1.0, beta=0.2, l1=0.02, l2=0.05, epochs=4)

_STEM_BYTES = (4, 6, 8)
_CUE_BITS = 21

# Thresholds for a cue's G-test statistic and its lift (frequency in toxic examples relative to clean ones).
_LEAST_SIGNIFICANCE, _LEAST_LIFT = 14.0, 5.0

# Densities are per 100 words. This is added to every text's word count to avoid extreme values for very short texts.
_PRIOR_WORD_COUNT = 50


@dataclass(frozen=True)
class Lexicon:
    """``features`` maps each hashed word or stem to its feature index, or 0 if it isn't a cue. Feature 0 is the bias."""

    features: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return the square root of each cue's density per text, which limits dilution of toxicity in long texts."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        features = self.features[_hash_cues(words)]
        _, word_indices = np.nonzero(features)
        bias_keys = np.arange(len(texts) + 1) << _CUE_BITS
        cue_keys = (
            offsets_to_row_indices(words.offsets)[word_indices] << _CUE_BITS
            | features[features > 0]
        )
        keys, counts = run_length_encode(
            np.sort(np.concatenate((bias_keys[:-1], cue_keys)))
        )
        row_indices, features = np.divmod(keys, 1 << _CUE_BITS)
        densities = np.where(
            features > 0,
            100 * counts / (words.counts[row_indices] + _PRIOR_WORD_COUNT),
            1,
        )
        return SparseRows(
            np.searchsorted(keys, bias_keys),
            features,
            np.sqrt(densities, dtype=np.float32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. All three components are bounded in size, at about 30 MB in total."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return softmax(self.lexicon(self.deobfuscator(texts)).dot(self.weights))[:, 1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    training: FtrlParams = TRAINING,
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs``, and the scorer on those with a ``toxic`` value of 1 or 0 in ``labels``.

    The scorer is fitted on at most ``sample_rows`` labelled documents, sampled by id hash. Null labels are ignored,
    and an id with conflicting labels is treated as toxic. Examples are deduplicated by id, then by label and text.
    """
    spark = docs.sparkSession
    deobfuscator = train_deobfuscator(docs)
    deobfuscator_bc = share(spark, deobfuscator)

    label = F.max((F.col("toxic").cast("int") == 1).cast("int")).alias("label")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    sampled_labels = checkpoint(
        top_n_rows(doc_labels, [F.xxhash64("doc_id")], sample_rows)
    )
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deobfuscated = checkpoint(
        map_texts(
            _deduplicate_by_id(labelled),
            lambda texts: [deobfuscator_bc.value(texts)],
            "text string",
            ["doc_id", "label"],
        )
    )
    # Deduplicate texts by digest. Only ids are broadcast, and never more than ``sample_rows``.
    canonical_ids = deobfuscated.groupBy("label", digest("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = deobfuscated.join(
        F.broadcast(canonical_ids), "doc_id", "left_semi"
    ).select("label", "text")
    # Coalesce, as the sample could otherwise span one file per corpus split, and each task emits its own partial counts.
    num_partitions = sample_rows // training.rows_per_task + 1
    sample, (num_examples, num_toxic) = checkpoint_measuring(
        deduplicated.coalesce(num_partitions),
        F.struct(F.count("*"), F.count_if(F.col("label") == 1)),
    )
    release_checkpoints(deobfuscated)

    lexicon = _learn_lexicon(sample, num_examples - num_toxic, num_toxic)
    lexicon_bc = share(spark, lexicon)
    weights = fit_softmax(
        sample,
        lambda texts: lexicon_bc.value(texts),
        (int(lexicon.features.max()) + 1, 2),
        training,
    )
    if not num_examples:
        weights[0, 1] = -np.inf
    release_checkpoints(sampled_labels, sample)
    return ToxicityModel(deobfuscator, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for every row, even if its id is duplicate or null.

    Null or empty text scores like any text without cues. A model trained without labels returns 0. No shuffle is needed.
    Runtime is linear in text length, but an unbroken run of ambiguous characters, such as ``a1a1a1...``, is decoded
    one character at a time, which is about 1,000 times slower than plain text.
    """
    model_bc = share(docs.sparkSession, model)
    return map_texts(docs, lambda texts: [model_bc.value(texts)], "score double")


def _deduplicate_by_id(labelled: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each id. Checks for duplicate ids first to avoid a needless text shuffle."""
    if labelled.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return labelled
    return top_per_group(labelled, ["doc_id"], ["text"], 1).drop("place")


def _hash_cues(words: TokenizedTexts) -> np.ndarray:
    """Return a matrix of hashes with one column per word, one row for whole words and one row per stem length."""
    stems = [
        (words.stems(size) + np.uint64(size << 60)) * GOLDEN_RATIO
        for size in _STEM_BYTES
    ]
    return (np.stack([words.hashes(), *stems]) >> (64 - _CUE_BITS)).view(np.int64)


def _extract_cues_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC)
        unique_keys, _ = run_length_encode(
            np.sort(
                offsets_to_row_indices(words.offsets) << _CUE_BITS | _hash_cues(words),
                axis=None,
            )
        )
        row_indices, cues = np.divmod(unique_keys, 1 << _CUE_BITS)
        yield chunk["label"].to_numpy()[row_indices] << _CUE_BITS | cues


def _learn_lexicon(sample: DataFrame, clean: int, toxic: int) -> Lexicon:
    """Find candidate cues in toxic examples, then count just those in clean examples, which can only weaken a cue."""
    doc_freqs = count_cells(
        sample.filter(F.col("label") == 1), _extract_cues_by_label, 2 << _CUE_BITS
    ).reshape(2, -1)
    is_candidate_bc = share(
        sample.sparkSession,
        _select_significant_cues(doc_freqs, clean, toxic).features > 0,
    )

    def extract_candidate_cues(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            cues[is_candidate_bc.value[cues]]
            for cues in _extract_cues_by_label(batches)
        )

    doc_freqs[0] = count_cells(
        sample.filter(F.col("label") == 0), extract_candidate_cues, 1 << _CUE_BITS
    )
    is_candidate_bc.destroy()
    return _select_significant_cues(doc_freqs, clean, toxic)


def _select_significant_cues(holders: np.ndarray, clean: int, toxic: int) -> Lexicon:
    """Build the lexicon from per-class document frequencies (``holders``) and class sizes (``clean``, ``toxic``)."""
    candidates = np.flatnonzero(holders[1] * clean > _LEAST_LIFT * holders[0] * toxic)
    class_sizes = np.array([[clean], [toxic]])
    observed = np.stack([holders[:, candidates], class_sizes - holders[:, candidates]])
    expected = observed.sum(1, keepdims=True) * class_sizes / max(clean + toxic, 1)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        (0, 1)
    )
    cues = candidates[g_statistic >= _LEAST_SIGNIFICANCE]
    features = np.zeros(holders.shape[1], np.int32)
    features[cues] = np.arange(1, len(cues) + 1)
    return Lexicon(features)
