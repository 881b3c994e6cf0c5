"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.arrays import (
    to_code_points,
    offsets_to_row_indices,
    run_length_encode,
)
from crawlframe.llm.columns import sanitized_text
from crawlframe.llm.linear import FtrlParams, SparseRows, softmax
from crawlframe.llm.sparse_softmax import (
    WEIGHTS_PER_CLASS,
    SparseWeights,
    calibrate,
    fit_sparse_softmax,
)
from crawlframe.llm.tasks import count_text_cells, map_texts, share
from crawlframe.operators.joins import broadcast_if_small
from crawlframe.operators.ordering import top_per_group
from crawlframe.sources.checkpoints import checkpoint, release_checkpoints

UNDETERMINED = "und"

ROWS_PER_LANGUAGE = 5000
DEFAULT_FTRL_PARAMS = FtrlParams(alpha=1.0, beta=0.05, l1=0.002, l2=0.01)

# Hold out every Nth sampled text for calibration. A language with fewer than N texts uses them all for training.
_CALIBRATION_SHARE = 10

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class CharacterNgrams:
    """Vectorizer that hashes lowercased character n-grams up to length ``longest`` into ``2 ** hash_bits`` features."""

    longest: int = 4
    hash_bits: int = 18
    idf: np.ndarray | None = None

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each feature in each text."""
        offsets, code_points = to_code_points(texts, self.longest - 1)
        key_type = np.uint32 if len(offsets) << self.hash_bits < 2**32 else np.uint64
        row_start_keys = np.arange(len(offsets), dtype=key_type) << self.hash_bits
        row_prefixes = np.repeat(row_start_keys[:-1], np.diff(offsets))
        hashes = np.zeros(len(code_points), np.uint32)
        keys = []
        # N-grams that run past the end of a text read only space padding, never the next text.
        padded = np.pad(code_points, (0, self.longest - 1), constant_values=ord(" "))
        for shift in range(self.longest):
            hashes = (
                hashes + padded[shift : shift + len(code_points)]
            ) * _HASH_MULTIPLIER
            keys.append(row_prefixes | hashes >> (32 - self.hash_bits))
        keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
        return SparseRows(
            np.searchsorted(keys, row_start_keys),
            (keys & (2**self.hash_bits - 1)).astype(np.intp),
            counts,
        )

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        offsets, features, counts = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        norms = np.sqrt(
            np.bincount(offsets_to_row_indices(offsets), values**2, len(texts)),
            dtype=np.float32,
        )
        return SparseRows(
            offsets, features, values / np.repeat(norms, np.diff(offsets))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Stores only non-zero weights, up to a fixed limit per language."""

    languages: tuple[str, ...]
    ngrams: CharacterNgrams
    weights: SparseWeights
    temperature: float = 1.0


def train_identifier(
    docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    ngrams: CharacterNgrams = CharacterNgrams(),
    training: FtrlParams = DEFAULT_FTRL_PARAMS,
    weights_per_language: int = WEIGHTS_PER_CLASS,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Weights are fitted on a sample of up to
    ``rows_per_language`` distinct texts per language, chosen by lowest hash, so duplicates cannot skew the sample.
    A tenth of the sample is held out for temperature scaling.
    """
    spark = docs.sparkSession
    labelled = docs.select(sanitized_text().alias("text"), "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    hash_counts = checkpoint(hashed.groupBy("lang", "draw").count())
    lang_counts = dict(sorted(hash_counts.groupBy("lang").sum("count").collect()))
    doc_freqs = count_text_cells(
        labelled, lambda texts: ngrams.counts(texts).features, 2**ngrams.hash_bits
    )
    vectorizer = replace(
        ngrams,
        idf=1
        + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs), dtype=np.float32),
    )

    sample_keys = top_per_group(
        hash_counts.drop("count"), ["lang"], ["draw"], rows_per_language
    )
    label = (
        F.array_position(F.lit(list(lang_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    sampled_docs = hashed.join(
        broadcast_if_small(sample_keys, len(lang_counts) * rows_per_language),
        ["lang", "draw"],
    )
    sample = checkpoint(
        sampled_docs.select(
            "text", label.cast("int").alias("label"), "place"
        ).distinct()
    )
    is_holdout = F.col("place") % _CALIBRATION_SHARE == 0

    vectorizer_bc = share(spark, vectorizer)
    shape = (2**ngrams.hash_bits, len(lang_counts))
    train_set = sample.filter(~is_holdout)
    weights = fit_sparse_softmax(
        train_set,
        lambda texts: vectorizer_bc.value(texts),
        shape,
        training,
        weights_per_language,
    )
    weights_bc = share(spark, weights)
    temperature = calibrate(
        sample.filter(is_holdout),
        lambda texts: weights_bc.value.logits(vectorizer_bc.value(texts)),
    )
    release_checkpoints(hash_counts, sample)
    for broadcast in (vectorizer_bc, weights_bc):
        broadcast.destroy()
    return LanguageIdentifier(tuple(lang_counts), vectorizer, weights, temperature)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` for every row, without a shuffle.

    Duplicates and null ids are preserved. The score is a calibrated probability, and ties are broken alphabetically by
    language. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages.
    """
    if not identifier.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    identifier_bc = share(docs.sparkSession, identifier)

    def predict(texts: pa.Array) -> list:
        model = identifier_bc.value
        probabilities = softmax(
            model.weights.logits(model.ngrams(texts)) / model.temperature
        )
        return [
            pa.array(model.languages).take(probabilities.argmax(1)),
            probabilities.max(1),
        ]

    predictions = map_texts(
        docs,
        predict,
        "best string, chance double",
        ("doc_id", _has_letter().alias("has_letter")),
    )
    return predictions.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("best"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("chance")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
