"""Personal data (PII) detection using weak supervision. Runs entirely in the JVM.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. No labeled data is
needed: a classifier is trained on the votes for all candidates in the corpus and then scores them. Texts are read once
and never shuffled. Intermediate results store offsets, votes and hashes, never the personal data itself.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import digest
from crawlframe.llm.columns import (
    let,
    merge_spans,
    split_around_spans,
    prefix_scan,
    sanitized_text,
)
from crawlframe.llm.personal_kinds import ENTITY_TYPES, EntityType, build_prefilter_text
from crawlframe.llm.weak_supervision import FEATURE_PASSES, SpanClassifier, encode_votes
from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring

PLACEHOLDER = "[PERSONAL]"

# Characters of context that labelers and features see on each side of a span, truncated at the next span of its type.
_CONTEXT_CHARS = 40

# Lexical features per span: previous word, next word, the span's last word, and its word shape.
_FEATURE_COUNT = 4

# Approximate size of one span, measured in rows of a few numeric columns.
_ROWS_PER_SPAN = 4

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, is_checked: boolean, probability: double>>"


def train_span_classifier(
    docs: DataFrame,
    kinds: Sequence[EntityType] = ENTITY_TYPES,
    passes: int = FEATURE_PASSES,
) -> SpanClassifier:
    """Train a classifier on all candidate spans. Its ``label_models`` hold each labeler's estimated reliability."""
    return _fit_classifier(
        _generate_candidate_spans(docs, [], kinds).filter(F.col("kind").isNotNull()),
        kinds,
        passes,
    )


def find_personal_data(
    docs: DataFrame,
    keys: Sequence[Column | str] = ("doc_id",),
    kinds: Sequence[EntityType] = ENTITY_TYPES,
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Return each row's ``keys`` and the PII ``spans`` in its full text, including duplicate rows and null keys.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and the classifier's ``probability``.
    Spans with ``is_checked`` passed their entity type's validation check and are always reported. Other spans are
    reported if their probability exceeds 0.5 and they are not nested in an earlier span; if they failed a check, their
    ``kind`` is prefixed with ``likely_``. Spans are sorted by start, with ties broken by the order of ``kinds``. A null
    or empty text has no spans.

    If no ``classifier`` is given, one is trained on the same documents. Only ``text`` and the keys are read.
    """
    candidate_rows = checkpoint(_generate_candidate_spans(docs, keys, kinds))
    candidates = candidate_rows.filter(F.col("kind").isNotNull())
    scored = (classifier or _fit_classifier(candidates, kinds, FEATURE_PASSES)).score(
        candidates
    )

    failed_check = F.col("kind").isin(
        [kind.name for kind in kinds if kind.check]
    ) & ~F.col("is_checked")
    label = F.concat(F.when(failed_check, "likely_").otherwise(""), "kind").alias(
        "kind"
    )
    rank = F.array_position(F.lit([kind.name for kind in kinds]), F.col("kind"))
    entry = F.struct(
        "start",
        rank,
        F.struct("start", "end", label, "is_checked", "probability").alias("span"),
    )
    accepted = F.sort_array(
        F.collect_list(
            F.when(F.col("is_checked") | (F.col("probability") > 0.5), entry)
        )
    )["span"]
    detections = scored.groupBy("row").agg(
        F.first("keys").alias("keys"), let(accepted, _drop_nested_spans).alias("spans")
    )
    unmatched_docs = candidate_rows.filter(F.col("kind").isNull()).select(
        "keys", F.array().cast(_SPANS_TYPE)
    )
    return detections.drop("row").union(unmatched_docs).select("keys.*", "spans")


def redact_personal_data(
    docs: DataFrame,
    kinds: Sequence[EntityType] = ENTITY_TYPES,
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Replace each PII span, or group of overlapping spans, in ``text`` with a placeholder.

    All rows and columns are preserved. Rows without personal data are unchanged, even if their text is null.
    """
    text_hash = digest(sanitized_text()).alias("address")
    detections = find_personal_data(docs, [text_hash], kinds, classifier).filter(
        F.size("spans") > 0
    )
    detections, size = checkpoint_measuring(
        detections.dropDuplicates(["address"]), F.zeroifnull(F.sum(F.size("spans") + 1))
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), text_hash)
    joined = lookup(
        keyed_docs, broadcast_if_small(detections, size * _ROWS_PER_SPAN), ["address"]
    )
    segments = split_around_spans(
        F.make_valid_utf8("row.text"), merge_spans(F.col("spans"))
    )
    redacted = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        F.array_join(segments, PLACEHOLDER)
    )
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _fit_classifier(
    candidates: DataFrame, kinds: Sequence[EntityType], passes: int
) -> SpanClassifier:
    return SpanClassifier.fit(
        candidates, {kind.name: kind.labelers for kind in kinds}, _FEATURE_COUNT, passes
    )


def _generate_candidate_spans(
    docs: DataFrame, keys: Sequence[Column | str], kinds: Sequence[EntityType]
) -> DataFrame:
    """Return one row per candidate span, with votes and features. A text with none gets one row with null ``kind``."""

    def select_by_kind(expr_by_kind: dict[str, Column], default: object) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("kind") == name, expr)
                for name, expr in expr_by_kind.items()
            ),
            F.lit(default)
        )

    texts = docs.select(
        F.monotonically_increasing_id(), F.struct(*keys), sanitized_text()
    ).toDF("row", "keys", "text")
    texts = texts.withColumn("excerpt", build_prefilter_text("text"))
    matches_by_kind = F.array_compact(F.array(*map(_extract_matches_and_gaps, kinds)))
    spans = texts.select(
        "row",
        "keys",
        F.inline_outer(F.flatten(F.transform(matches_by_kind, _locate_matches))),
    )
    return spans.select(
        "row",
        "keys",
        "start",
        "end",
        "kind",
        select_by_kind(
            {kind.name: kind.check() for kind in kinds if kind.check}, False
        ).alias("is_checked"),
        select_by_kind(
            {kind.name: encode_votes(kind.labelers) for kind in kinds}, 0
        ).alias("votes"),
        _hash_features().alias("features"),
    )


def _extract_matches_and_gaps(kind: EntityType) -> Column:
    """Extract a type's ``matches`` in ``text`` and, if any, the ``gaps`` around them. Null if its prefilter fails."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split("text", kind.pattern))
        return F.struct(
            F.lit(kind.name).alias("kind"), matches.alias("matches"), gaps.alias("gaps")
        )

    extracted = let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), with_gaps)
    return (
        F.when(F.col("excerpt").rlike(kind.clue), extracted) if kind.clue else extracted
    )


def _locate_matches(cut: Column) -> Column:
    """Add offsets and context to each match. Spark doesn't return match offsets, so they come from cumulative lengths."""
    matches, gaps = cut["matches"], cut["gaps"]

    def build_span(end: Column, i: Column) -> Column:
        return F.struct(
            (end - F.length(matches[i])).alias("start"),
            end.alias("end"),
            cut["kind"].alias("kind"),
            matches[i].alias("match"),
            F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    lengths = F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
    return F.transform(prefix_scan(lengths, operator.add), build_span)


def _hash_features() -> Column:
    last_word = r"(?<![\p{L}\p{N}])([\p{L}\p{N}]++)[^\p{L}\p{N}]*+\z"
    first_word = r"([\p{L}\p{N}]+)"
    shape = F.col("match")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    sources = ("before", last_word), ("after", first_word), ("match", last_word)
    features = [
        *(F.lower(F.regexp_extract(column, pattern, 1)) for column, pattern in sources),
        shape,
    ]
    return F.array(
        *(F.xxhash64("kind", F.lit(i), feature) for i, feature in enumerate(features))
    )


def _drop_nested_spans(ordered: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span.is_checked
            | (span.end > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    return let(prefix_scan(ordered["end"], F.greatest), filter_spans)
