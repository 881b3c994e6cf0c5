"""A text classifier for any number of labels and words. The model is a table, and scoring is a join on the word."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.joins import grid_join, lookup
from crawlframe.operators.ordering import with_row_number, top_per_group
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)
from crawlframe.sources.files import write_parquet

# Number of highest-gain labels considered per word in the first pass. Each later pass considers more.
INITIAL_DEPTH = 128
_DEPTH_GROWTH_FACTOR = 8

# Gains are fixed-point integers in this unit, so sums and ties don't depend on row order.
_GAIN_UNIT = 2.0**-32

# Sentinel tokens that can't collide with real words. Every text has the first once, and the second once per known word.
_ALWAYS, _PER_WORD = "\0always", "\0per word"

_MODEL_SCHEMA = "word string, label string, gain bigint, place int"


@dataclass(frozen=True)
class WordClassifier:
    """Complement Naive Bayes (Rennie et al., 2003) over a ``words`` column. This variant suits rare labels.

    A label's score measures how unlikely a text is under all other labels, as a sum over the words the text and label
    share. ``gains`` holds that ``gain`` for each co-occurring ``word`` and ``label``, and the label's rank for the word
    as ``place``, ordered by descending gain and then by name.
    """

    gains: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "WordClassifier":
        """Train on rows of ``words`` and ``label``. A multi-label text has one row per label."""
        counts = checkpoint(
            examples.select("label", _explode_distinct_words())
            .groupBy("label", "word")
            .count()
        )
        word_totals, smoothed_total = checkpoint_measuring(
            counts.groupBy("word").agg(F.sum("count").alias("total")),
            F.zeroifnull(F.sum(F.col("total") + 1)),
        )
        gain = F.log1p("total") - F.log1p(F.col("total") - F.col("count"))
        word_gains = lookup(counts, word_totals, ["word"]).select(
            "label", "word", gain.alias("gain")
        )
        length_gains = counts.groupBy("label").agg(
            F.lit(_PER_WORD), F.log(smoothed_total - F.sum("count"))
        )
        gains = word_gains.union(length_gains).withColumn(
            "gain", F.floor(F.col("gain") / _GAIN_UNIT) + 1
        )
        ranked = with_row_number(gains, ["word"], [F.desc("gain"), "label"])
        release_checkpoints(counts, word_totals)
        return cls(ranked)

    def saved_and_reloaded(self, output_dir: str) -> "WordClassifier":
        """Save the model as the ``model`` table, overwriting any existing one, and return the reloaded classifier."""
        write_parquet(self.gains, output_dir, "model")
        return WordClassifier.load(output_dir)

    @classmethod
    def load(cls, output_dir: str) -> "WordClassifier":
        """Load the classifier saved in ``output_dir``."""
        return cls(
            SparkSession.active()
            .read.schema(_MODEL_SCHEMA)
            .parquet(f"{output_dir}/model")
        )

    def suggest(
        self, texts: DataFrame, top_k: int, depth: int = INITIAL_DEPTH
    ) -> DataFrame:
        """Replace ``words`` with ``suggested``: the ``top_k`` most likely labels, best first, with ties broken by name.

        A word common to most labels would pair every text with every label. To avoid that, only each word's top
        ``depth`` labels are scored, and the next gains give an upper bound on all others (Fagin's threshold algorithm).
        Texts left unresolved are retried at a greater depth, so ``depth`` affects performance only, never the result.
        A classifier trained on no data returns empty suggestions.
        """
        texts = checkpoint(texts.withColumn("_text", F.monotonically_increasing_id()))
        terms = self._terms(texts)
        depth = max(depth, top_k)
        results = []
        ((label_count,),) = self.gains.agg(F.zeroifnull(F.max("place"))).collect()
        while True:
            ranked = (
                self._rank_within(terms, top_k, depth)
                if depth < label_count
                else self._rank(terms, top_k)
            )
            ranked, unresolved_count = checkpoint_measuring(
                ranked, F.count_if(~F.col("is_settled"))
            )
            results.append(ranked.filter("is_settled").select("_text", "suggested"))
            if not unresolved_count:
                break
            prev_terms = terms
            terms = checkpoint(
                terms.join(ranked.filter("NOT is_settled"), "_text", "left_semi")
            )
            release_checkpoints(prev_terms)
            depth *= _DEPTH_GROWTH_FACTOR
        release_checkpoints(terms)
        suggestions = (
            texts.drop("words")
            .join(reduce(DataFrame.union, results), "_text", "left")
            .drop("_text")
        )
        return suggestions.withColumn("suggested", F.coalesce("suggested", F.array()))

    def _terms(self, texts: DataFrame) -> DataFrame:
        """Return each text's in-vocabulary words, with the ``weight`` applied to their gains."""
        vocabulary = self.gains.filter(F.col("place") == 1).select("word")
        known_words = lookup(
            texts.select("_text", _explode_distinct_words()),
            vocabulary,
            ["word"],
            "left_semi",
        )
        length_terms = known_words.groupBy("_text").agg(F.lit(_PER_WORD), F.count("*"))
        return checkpoint(
            known_words.withColumn("weight", F.lit(1)).union(length_terms)
        )

    def _rank(self, terms: DataFrame, top_k: int) -> DataFrame:
        return _select_top_labels(_score_labels(terms, self.gains), top_k).withColumn(
            "is_settled", F.lit(True)
        )

    def _rank_within(self, terms: DataFrame, top_k: int, depth: int) -> DataFrame:
        rank = F.col("place")
        weighted_gain = F.col("weight") * F.col("gain")
        candidates = _score_labels(terms, self.gains.filter(rank <= depth))
        truncated_terms = lookup(
            terms, self.gains.filter(rank == depth + 1), ["word"], "inner"
        )
        candidate_terms = candidates.join(
            truncated_terms.select("_text", "word", "weight"), "_text"
        )
        tail_gains = lookup(
            candidate_terms, self.gains.filter(rank > depth), ["word", "label"], "inner"
        )
        scores = (
            candidates.union(tail_gains.select("_text", "label", weighted_gain))
            .groupBy("_text", "label")
            .sum("score")
        )
        # To reach the bound, a label must tie with the first excluded label of every word, and so sort after it by name.
        bound = F.struct(
            (-F.sum(weighted_gain)).alias("cost"), F.max("label").alias("label")
        ).alias("bound")
        top_labels = _select_top_labels(scores.toDF("_text", "label", "score"), top_k)
        with_bounds = top_labels.join(
            truncated_terms.groupBy("_text").agg(bound), "_text"
        )
        return with_bounds.withColumn("is_settled", F.col("weakest") < F.col("bound"))


def _explode_distinct_words() -> Column:
    words = F.array_compact(F.coalesce("words", F.array()))
    return F.explode(F.array_distinct(F.array_append(words, _ALWAYS))).alias("word")


def _score_labels(terms: DataFrame, gains: DataFrame) -> DataFrame:
    """Compute each text's ``score`` for the labels that share a word with it. Frequent words are salted by their counts.

    A word's labels are shuffled as short arrays, which are exploded only in the task that aggregates the text.
    """
    entries = F.collect_list(F.struct("label", "gain"))
    label_chunks = gains.groupBy(
        "word", F.ceil(F.col("place") / INITIAL_DEPTH).alias("list")
    ).agg(entries["label"].alias("label"), entries["gain"].alias("gain"))
    joined = grid_join(terms, label_chunks, "word").repartition("_text")
    pairs = joined.select("_text", "weight", F.inline(F.arrays_zip("label", "gain")))
    return pairs.groupBy("_text", "label").agg(
        F.sum(F.col("weight") * F.col("gain")).alias("score")
    )


def _select_top_labels(scores: DataFrame, top_k: int) -> DataFrame:
    """Return each text's top labels as ``suggested``, and the cost and name of the lowest-ranked one as ``weakest``."""
    entry = F.struct((-F.col("score")).alias("cost"), "label")
    top_by_text = top_per_group(
        scores, ["_text"], [F.desc("score"), "label"], top_k
    ).groupBy("_text")
    return top_by_text.agg(
        F.sort_array(F.collect_list(entry))["label"].alias("suggested"),
        F.max(entry).alias("weakest"),
    )
