"""Document quality rules, with results stored in a ledger of failure bitmasks.

Metrics are computed once per text and each rule maps to one bit. A policy is a mask over those bits, so evaluating
another policy or running a rule ablation reads only the small ledger, not the texts. Everything runs in the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.columns import let, total, sanitized_text
from crawlframe.sources.checkpoints import checkpoint

# Repetition is detected over eight-word windows. Window hashes are built by doubling: two words, four, then eight.
_DOUBLINGS = 3
REPEAT_WINDOW = 2**_DOUBLINGS

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRule:
    """A predicate on text metrics. Persisted ledgers depend on ``bit``, so assign a new bit when a rule changes."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    QualityRule(0, "too_few_words", lambda m: m.n_words < 20),
    QualityRule(
        1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words
    ),
    QualityRule(2, "repeated_lines", lambda m: 100 * m.n_dup_lines > 30 * m.n_lines),
    QualityRule(3, "many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    QualityRule(5, "few_letters", lambda m: 100 * m.n_letters < 50 * m.word_chars),
    QualityRule(6, "mostly_capitals", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    QualityRule(7, "short_lines", lambda m: m.n_words < 3 * m.n_lines),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"Unknown quality rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def accepts(self, failed_bits: Column) -> Column:
        """Return a boolean column that is true when none of the policy's rules failed."""
        return failed_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
WEB_POLICY = QualityPolicy(
    "web-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
    ),
)
PROSE_POLICY = QualityPolicy(
    "prose-1", (*WEB_POLICY.rules, "repeated_lines", "short_lines")
)
POLICIES = (BASE_POLICY, WEB_POLICY, PROSE_POLICY)


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text metrics and ``failed_bits`` for every row, including those with duplicate or null ids.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by any eight-word window that occurs more than once in the
    text. A null or empty text has 0 for every metric and fails only ``too_few_words``. No shuffle is required.
    """
    return docs.select("doc_id", F.inline(F.array(_build_ledger_entry())))


def apply_policy(ledger: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and, for rejected documents, the ``failed_rules`` to the ledger."""
    bits = F.col("failed_bits")
    failed = [
        F.when(bits.bitwiseAND(policy.mask & 1 << rule.bit) != 0, rule.name)
        for rule in RULES
    ]
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.accepts(bits),
            "failed_rules": F.concat_ws(",", *failed),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count all ``documents``, those ``failing`` the rule and those ``kept`` by the policy.

    ``kept_if_toggled`` is the number kept with the rule disabled, or enabled if it isn't ``enforced``. The ledger is
    pre-aggregated to one row per distinct bitmask, so additional policies are nearly free. An empty ledger produces no
    rows.
    """
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("enforced"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]

    def count_passing(mask: Column) -> Column:
        return F.sum(
            F.when(
                F.col("failed_bits").bitwiseAND(mask) == 0, F.col("count")
            ).otherwise(0)
        )

    bitmask_counts = (
        ledger.groupBy("failed_bits").count().select("*", F.inline(F.array(*ablations)))
    )
    return bitmask_counts.groupBy("policy", "rule", "enforced").agg(
        F.sum("count").alias("documents"),
        (F.sum("count") - count_passing(F.col("bit"))).alias("failing"),
        count_passing(F.col("mask")).alias("kept"),
        count_passing(F.col("mask").bitwiseXOR(F.col("bit"))).alias("kept_if_toggled"),
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = WEB_POLICY, ledger_path: str | None = None
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Each row is evaluated on its own text.

    If ``ledger_path`` is set, the full ledger is written there as a new table. Each rule is still evaluated only once.
    """
    if ledger_path is None:
        return docs.filter(policy.accepts(_build_ledger_entry()["failed_bits"]))
    evaluated = checkpoint(
        docs.select(F.struct("*").alias("row"), _build_ledger_entry().alias("entry"))
    )
    evaluated.select("row.doc_id", "entry.*").write.parquet(ledger_path)
    return evaluated.filter(policy.accepts(F.col("entry.failed_bits"))).select("row.*")


def _build_ledger_entry() -> Column:
    def with_failed_bits(metrics: Column) -> Column:
        bits = (
            F.shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in RULES
        )
        return metrics.withField(
            "failed_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        )

    def split_text(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    return let(
        let(let(sanitized_text(), split_text), _compute_metrics), with_failed_bits
    )


def _compute_metrics(parts: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(parts.text, f"[^{char_class}]+", ""))

    metrics = {
        "n_words": F.size(parts.words),
        "word_chars": F.length(F.concat_ws("", parts.words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
        "n_repeat_words": _count_repeated_words(parts.words),
        "n_lines": F.size(parts.lines),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows with duplicate hashes are compared exactly; most texts have none."""

    def hash_pairs(width: int) -> Callable[[Column], Column]:
        return lambda parts: F.zip_with(
            parts,
            F.slice(parts, width + 1, F.size(parts)),
            lambda a, b: F.xxhash64(a, b),
        )

    def make_window(key: Column, start: Column) -> Column:
        return F.struct(key.alias("key"), start.alias("start"))

    def make_text_window(start: Column) -> Column:
        return make_window(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)), start
        )

    def count_covered(starts: Column) -> Column:
        deltas = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return total(
            F.transform(deltas, lambda delta: F.least(delta, F.lit(REPEAT_WINDOW)))
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_window_starts(F.transform(hashes, make_window))
        repeated = _find_duplicate_window_starts(
            F.transform(candidates, make_text_window)
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(repeated, count_covered)
        )

    hashed = reduce(let, (hash_pairs(2**level) for level in range(_DOUBLINGS)), words)
    return let(
        F.slice(hashed, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))),
        count_from_hashes,
    )


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted ``start`` values of windows with a duplicate ``key``. Sorting makes duplicates adjacent."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == F.get(sorted_windows, i - 1).key) | (
                window.key == F.get(sorted_windows, i + 1).key
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    return let(F.sort_array(windows), get_duplicate_starts)
