"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

A *blob* is a text, content-addressed by its SHA-256. The ledger records the rule versions applied to each blob and
their findings, so a run scans only new (blob, rule version) pairs: one copy of each new blob, and existing blobs under
new rules. It stores offsets, never the secrets themselves. Everything runs in the JVM.
"""

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.columns import (
    let,
    merge_spans,
    split_around_spans,
    prefix_scan,
    sanitized_text,
)
from crawlframe.operators.joins import broadcast_if_small, lookup, with_bloom_flag
from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints
from crawlframe.sources.folders import create_folder, scratch_folder

PLACEHOLDER = "[REDACTED]"

_FINDINGS_TYPE = "array<struct<start: int, end: int, value_start: int, kind: string, rule_version: string>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"

# For broadcast size estimates: one finding is roughly the size of this many narrow numeric rows.
_ROWS_PER_FINDING = 8


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as findings of one ``kind``.

    Capture group ``value_group`` holds the secret and must end where the match ends. Matches whose value is shorter
    than ``min_length`` are dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so that changing a rule triggers a rescan of every blob."""
        definition = f"{self.value_group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private keys, tokens with a well-known prefix, JSON Web Tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1, 4),
)


def update_ledger(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, append the results, and return the pair count.

    The ledger is append-only, and each row stores a blob's rule versions together with their findings. An interrupted
    run therefore leaves no partial entries, and the next run scans the remaining pairs.
    """
    create_folder(docs.sparkSession, ledger_dir)
    active_versions = F.array(*(F.lit(rule.version) for rule in rules)).cast(
        "array<string>"
    )
    scanned_versions = F.flatten(F.collect_set("rule_versions")).alias("scanned")
    scan_history = _read_ledger(docs, ledger_dir).groupBy("blob").agg(scanned_versions)
    pending_versions = F.coalesce(
        F.array_except(active_versions, "scanned"), active_versions
    ).alias("rule_versions")
    is_fresh = ((F.col("count") == 1) & F.col("scanned").isNull()).alias("is_fresh")
    blobs, (n_pending_pairs, n_up_to_date) = checkpoint_measuring(
        docs.groupBy(_blob_hash())
        .count()
        .join(scan_history, "blob", "left")
        .select("blob", pending_versions, is_fresh),
        F.struct(
            F.zeroifnull(F.sum(F.size("rule_versions"))),
            F.count_if(F.size("rule_versions") == 0),
        ),
    )
    if n_pending_pairs:
        rule_findings = [
            F.when(F.array_contains("rule_versions", rule.version), _matches(rule))
            for rule in rules
        ]
        findings = F.flatten(F.array_compact(F.array(*rule_findings))).cast(
            _FINDINGS_TYPE
        )
        unscanned = _get_unscanned_texts(
            docs, blobs, active_versions, any_settled=n_up_to_date > 0
        )
        unscanned.select(
            "blob", "rule_versions", findings.alias("findings")
        ).write.mode("append").parquet(ledger_dir)
    release_checkpoints(blobs)
    return n_pending_pairs


def find_secrets(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return ``keys`` (e.g. path and revision), ``blob`` and ``findings`` per row, even for duplicate or null keys.

    Each finding has a ``kind``, the match's ``start`` and exclusive ``end`` in code points, and the secret's
    ``value_start``. Findings are sorted by start, then by rule order. A null text is treated as the empty blob and has
    no findings. Without ``ledger_dir``, the ledger is temporary and lasts only as long as the Spark application.
    """
    hashed_docs = docs.select(F.struct(*keys).alias("row"), _blob_hash())
    scanned = _with_findings(hashed_docs, docs, ledger_dir, rules)
    return scanned.select("row.*", F.lower(F.hex("blob")).alias("blob"), "findings")


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with a placeholder.

    All rows and columns are preserved. Rows without findings are unchanged, even if their text is null. In redacted
    rows, ``length_column`` is set to the new text length in characters.
    """
    scanned = _with_findings(
        docs.select(F.struct("*").alias("row"), _blob_hash()), docs, ledger_dir, rules
    )
    spans = F.transform(
        "findings",
        lambda f: F.struct(f["value_start"].alias("start"), f["end"].alias("end")),
    )
    redacted = F.array_join(
        split_around_spans(F.make_valid_utf8("row.text"), merge_spans(spans)),
        PLACEHOLDER,
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length("redacted"), F.col("row")[length_column])
        )
    redacted_docs = scanned.select(
        "row", F.when(F.size("findings") > 0, redacted).alias("redacted")
    )
    return redacted_docs.select(row.alias("row")).select("row.*")


def _blob_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")


def _read_ledger(docs: DataFrame, ledger_dir: str) -> DataFrame:
    return docs.sparkSession.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _get_unscanned_texts(
    docs: DataFrame, blobs: DataFrame, active_versions: Column, any_settled: bool
) -> DataFrame:
    """Return one ``text`` for each ``blob`` that has pending ``rule_versions``.

    Most blobs are *fresh* (unique and not yet in the ledger), so they can be scanned without a shuffle. A Bloom filter
    over the remaining blobs selects the texts that must be shuffled to be deduplicated and joined with ``blobs``.
    False positives simply take the same shuffle path, so the filter never affects the result.
    """
    pending = blobs.filter(F.size("rule_versions") > 0).drop("is_fresh")

    def prefilter_pending(df: DataFrame) -> DataFrame:
        return (
            with_bloom_flag(df, pending, "blob", "is_due")
            .filter("is_due")
            .drop("is_due")
            if any_settled
            else df
        )

    texts = prefilter_pending(docs.select(_blob_hash(), sanitized_text().alias("text")))
    texts = with_bloom_flag(
        texts,
        prefilter_pending(blobs.filter(~F.col("is_fresh"))),
        "blob",
        "is_doubtful",
    )
    fresh = texts.filter(~F.col("is_doubtful")).select(
        "blob", "text", active_versions.alias("rule_versions")
    )
    deduplicated = (
        texts.filter("is_doubtful").select("blob", "text").dropDuplicates(["blob"])
    )
    return fresh.unionByName(deduplicated.join(pending.hint("merge"), "blob"))


def _with_findings(
    hashed_docs: DataFrame,
    docs: DataFrame,
    ledger_dir: str | None,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Update the ledger, then join the current rules' findings to each row on ``blob``."""
    ledger_dir = ledger_dir or f"{scratch_folder(docs.sparkSession)}/ledger"
    update_ledger(docs, ledger_dir, rules)
    active_versions = F.array(*(F.lit(rule.version) for rule in rules)).cast(
        "array<string>"
    )

    def with_sort_key(finding: Column) -> Column:
        rank = F.array_position(active_versions, finding["rule_version"])
        return F.struct(
            finding["start"].alias("start"),
            rank.alias("rank"),
            finding.alias("finding"),
        )

    def deduplicate_active(sorted_entries: Column) -> Column:
        # Two runs may have recorded the same finding. ``array_distinct`` would take quadratic time on structs.
        return F.filter(
            sorted_entries,
            lambda x, i: (x["rank"] > 0) & ~x.eqNullSafe(F.get(sorted_entries, i - 1)),
        )

    active = let(
        F.sort_array(F.transform(F.flatten(F.collect_set("findings")), with_sort_key)),
        deduplicate_active,
    )["finding"]
    entries = _read_ledger(docs, ledger_dir).filter(F.size("findings") > 0)
    findings_by_blob, size = checkpoint_measuring(
        entries.groupBy("blob").agg(active.alias("findings")),
        F.sum(F.size("findings") + 1),
    )
    joined = lookup(
        hashed_docs,
        broadcast_if_small(findings_by_blob, (size or 0) * _ROWS_PER_FINDING),
        ["blob"],
    )
    return joined.withColumn(
        "findings", F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
    )


def _matches(rule: SecretRule) -> Column:
    """Return the rule's findings in ``text``, or null if the pattern doesn't match.

    Spark returns regex matches and the gaps between them but not their offsets, so those come from cumulative lengths.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def build_finding(match_info: Column) -> Column:
        end = match_info["end"]
        return F.struct(
            (end - F.length(match_info["match"])).alias("start"),
            end.alias("end"),
            (end - F.length(match_info["value"])).alias("value_start"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("rule_version"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        candidates = F.arrays_zip(
            matches, F.regexp_extract_all(text, pattern, rule.value_group), ends
        )
        candidates = candidates.cast(
            "array<struct<match: string, value: string, end: int>>"
        )
        valid_matches = F.filter(
            candidates,
            lambda candidate: F.length(candidate["value"]) >= rule.min_length,
        )
        return F.when(F.size(matches) > 0, F.transform(valid_matches, build_finding))

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
