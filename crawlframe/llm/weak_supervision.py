"""Train a span classifier without ground truth, from the votes of labeling functions of unknown accuracy.

Expectation-maximisation (EM) first fits the model of Dawid and Skene (1979): given a span's true class, each labeler
fires independently at its own rate. EM then continues over the spans' lexical features, which generalises to spans on
which every labeler abstains. Spans are processed only with DataFrame functions.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

FEATURE_PASSES = 3

# Prior probability that a span is positive.
_BELIEVED_SHARE = 0.3

# Prior strength: a fixed pseudo-count plus a fraction of the span count. The priors separate the two classes when the
# votes can't, e.g. when every span of a kind is negative, and the fraction keeps them effective at any data size.
_BELIEF_SPANS, _BELIEF_SHARE = 30, 0.005

_VOTE_STEPS = 200

# Additive smoothing for a feature's per-class counts, so that a few chance occurrences can't outweigh the labelers.
_SMOOTHING = 5


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes positive (``vote`` is 1) or negative (-1) where it ``fires``, and else abstains.

    ``coverage`` is its prior firing rate on the class it votes for, and ``errors`` is its prior rate on the other class.
    """

    name: str
    vote: int
    fires: Callable[[], Column]
    coverage: float
    errors: float = 0.02

    @property
    def believed_rates(self) -> tuple[float, float]:
        """The prior firing rates on negative and positive spans, in that order."""
        return (self.errors, self.coverage)[:: self.vote]


def encode_votes(labelers: Sequence[Labeler]) -> Column:
    """Return a bitmask in which bit ``i`` is set if labeler ``i`` fires."""
    return sum(
        (
            F.when(labeler.fires(), 1 << bit).otherwise(0)
            for bit, labeler in enumerate(labelers)
        ),
        F.lit(0),
    )


@dataclass(frozen=True)
class LabelModel:
    """Model for one kind of span: the positive ``share``, and each labeler's ``rates`` on negative and positive spans."""

    share: float
    rates: tuple[tuple[float, float], ...]

    @classmethod
    def fit(
        cls, labelers: Sequence[Labeler], pattern_counts: Mapping[int, int]
    ) -> "LabelModel":
        """Fit the model to the span counts per vote pattern, which are sufficient statistics for the likelihood."""
        model = prior = cls(
            _BELIEVED_SHARE, tuple(labeler.believed_rates for labeler in labelers)
        )
        num_spans = sum(pattern_counts.values())
        prior_weight = _BELIEF_SPANS + _BELIEF_SHARE * num_spans

        def fit_rate(
            class_counts: Mapping[int, float], bit: int, prior_rate: float
        ) -> float:
            num_fired = sum(
                count for votes, count in class_counts.items() if votes >> bit & 1
            )
            return (num_fired + prior_weight * prior_rate) / (
                sum(class_counts.values()) + prior_weight
            )

        for _ in range(_VOTE_STEPS):
            pos = {
                votes: count / (1 + math.exp(-model.log_odds(votes)))
                for votes, count in pattern_counts.items()
            }
            neg = {votes: count - pos[votes] for votes, count in pattern_counts.items()}
            rates = [
                (fit_rate(neg, bit, pair[0]), fit_rate(pos, bit, pair[1]))
                for bit, pair in enumerate(prior.rates)
            ]
            model = cls(
                (sum(pos.values()) + prior_weight * prior.share)
                / (num_spans + prior_weight),
                tuple(rates),
            )
        return model

    def log_odds(self, votes: int) -> float:
        """Return the log odds that a span with this vote pattern is positive."""
        likelihood_ratios = (
            pos_rate / neg_rate if votes >> bit & 1 else (1 - pos_rate) / (1 - neg_rate)
            for bit, (neg_rate, pos_rate) in enumerate(self.rates)
        )
        return math.log(self.share / (1 - self.share)) + sum(
            map(math.log, likelihood_ratios)
        )


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes over a span's ``votes`` and its array of ``width`` lexical ``features``, for each ``kind``.

    ``weights`` is a lookup table of ``size`` features and their log-odds contributions. It grows with the corpus, so it
    is broadcast only if it is small.
    """

    label_models: Mapping[str, LabelModel]
    width: int
    weights: DataFrame | None = None
    size: int = 0

    @classmethod
    def fit(
        cls,
        spans: DataFrame,
        labelers: Mapping[str, Sequence[Labeler]],
        width: int,
        passes: int = FEATURE_PASSES,
    ) -> "SpanClassifier":
        """Fit on all spans, deduplicated by kind, votes and features so that duplicate texts add no evidence."""
        examples = checkpoint(spans.select("kind", "votes", "features").distinct())
        # Safe to collect: a kind with n labelers has at most 2 ** n patterns, regardless of the span count.
        patterns = examples.groupBy("kind", "votes").count().collect()
        models = {
            kind: LabelModel.fit(
                kind_labelers,
                {
                    votes: count
                    for name, votes, count in sorted(patterns)
                    if name == kind
                },
            )
            for kind, kind_labelers in labelers.items()
        }
        classifier = cls(models, width)
        for _ in range(passes if patterns else 0):
            previous = classifier
            classifier = cls(
                models,
                width,
                *checkpoint_measuring(previous._next_weights(examples), F.count("*"))
            )
            if previous.weights is not None:
                release_checkpoints(previous.weights)
        release_checkpoints(examples)
        return classifier

    def score(self, spans: DataFrame) -> DataFrame:
        """Add the ``probability`` that each span is positive. Features not seen in training get zero weight."""
        log_odds_by_votes = self._per_kind(
            lambda model: list(map(model.log_odds, range(1 << len(model.rates))))
        )
        scored = spans.withColumn("log_odds", log_odds_by_votes[F.col("votes")])
        for feature_index in range(self.width if self.size else 0):
            keyed = scored.withColumn("feature", F.col("features")[feature_index])
            joined = lookup(
                keyed, broadcast_if_small(self.weights, self.size), ["feature"]
            )
            scored = joined.withColumn(
                "log_odds", F.col("log_odds") + F.zeroifnull("weight")
            ).drop("weight")
        return scored.select(
            *spans.columns, (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability")
        )

    def _next_weights(self, examples: DataFrame) -> DataFrame:
        """Run one EM step, weighting each feature by its expected per-class counts relative to the class priors."""

        def log_lift(expected: Column, baseline: Column) -> Column:
            return F.log(
                (F.sum(expected) + _SMOOTHING) / (F.sum(baseline) + _SMOOTHING)
            )

        prior = self._per_kind(lambda model: [model.share])[0]
        probability = F.col("probability")
        occurrences = self.score(examples).select(
            "kind", probability, F.explode("features").alias("feature")
        )
        weight = log_lift(probability, prior) - log_lift(1 - probability, 1 - prior)
        return occurrences.groupBy("feature").agg(weight.alias("weight"))

    def _per_kind(self, values_fn: Callable[[LabelModel], list[float]]) -> Column:
        values_by_kind = {
            kind: values_fn(model) for kind, model in self.label_models.items()
        }
        return F.from_json(
            F.lit(json.dumps(values_by_kind)), "map<string, array<double>>"
        )[F.col("kind")]
