"""Detect licenses by the digest of their canonical text. Matching runs entirely in the JVM.

Canonicalization removes differences that do not change a license: case, whitespace, punctuation, comment markers, list
numbers, copyright statements and spelling variants. Any other change, including terms appended to a copyright
statement, produces a different digest, so a modified license is not mistaken for the original.
"""

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.columns import text_hash, sanitized_text
from crawlframe.operators.joins import broadcast_if_small
from crawlframe.sources.checkpoints import checkpoint_measuring

# Maps spelling variants to their canonical form. Entries omit spaces to match the canonical text.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# A one-line notice consists of a subject, a verb, an optional "the" and a license name or alias.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "This code is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
RIGHTS_RESERVED_NOTICE = ("All-Rights-Reserved", "All rights reserved.")

# Complete license texts and standard headers, one per file, named after the license.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# File name suffix for long licenses, which include their own title.
_FULL = "_full"

# Copies of long licenses often end at or just before this line, omitting the appendix on how to apply the license.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Words that follow "copyright" or "(c)" in a license body, where a wrapped line could resemble a copyright statement.
_NON_HOLDER_WORDS = (
    r"and|are|disclaimer|doctrines|holders?|if|interest|laws?|licen[cs]e|notices?|on|or|owners?|ownership|permission"
    r"|statement|the\h*+(?:software|$)|treaty|under|year|you"
)

# Words that mark where the holder names end and license terms begin in a copyright line.
_LICENSE_TERM_WORDS = (
    "all rights reserved|licen[cs]ed|released|distributed|is|are|be|cannot|must|shall|no|not|only|except|unless|use"
    "|(?:non-?)?commercial|confidential|proprietary|forbidden|prohibited|permission|permitted|this"
)

# Match a copyright statement or list number at the start of a line, after any comment markers. A statement runs to the
# end of its line or sentence, or to the first license term. A period after an initial or title, or before "and", does
# not end a sentence.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = rf"(?:©|(?:copyright:?|\(c\))(?:\h*+(?:\(c\)|©|\d{{4}}|[<\[{{])|\h++(?=\p{{L}})(?!(?:{_NON_HOLDER_WORDS})\b)))"
_SENTENCE_END = r"(?<=\p{L}{2}[.!?;])(?<!\b(?:dr|jr|mr|ms|mrs|sr|st|co|prof)\.)\h++(?!and\b|copyright\b)\p{L}"
_HOLDERS = rf"[^\n]*?(?=\b(?:{_LICENSE_TERM_WORDS})(?=[.,;!]?(?:\s|$))(?<![.@]..)|{_SENTENCE_END}|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)]\h"

# For broadcast size estimates: a digest and its license id are about as large as this many narrow numeric rows.
_ROWS_PER_DIGEST = 4

# A line is a candidate start of a multi-line license if they share a prefix of this length. The prefixes are always
# broadcast, so their number per catalog is capped.
_OPENING_LETTERS, MOST_OPENINGS = 12, 500_000


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalog, with a ``license_id`` and ``text`` for every known license, header and notice."""

    def to_dataframe(entries: list[tuple[str, str]]) -> DataFrame:
        ids, texts = (F.lit(list(column)) for column in zip(*entries))
        return (
            spark.range(0, 1, 1, 1)
            .select(F.inline(F.arrays_zip(ids, texts)))
            .toDF("license_id", "text")
        )

    files = [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(LICENSE_TEXTS_DIR.glob("*.txt"))
    ]
    short_texts = [(name, text) for name, text in files if not name.endswith(_FULL)]
    full_texts = [
        (name.removesuffix(_FULL), text) for name, text in files if name.endswith(_FULL)
    ]
    terms_only = [
        (name, text.partition(_END_OF_TERMS)[0] + ending)
        for name, text in full_texts
        if _END_OF_TERMS in text
        for ending in ("", _END_OF_TERMS)
    ]
    title_variants = [
        (name, f"{title}\n{rights_notice}\n{text}")
        for name, text in short_texts
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        )
        for rights_notice in ("", RIGHTS_RESERVED_NOTICE[1])
    ]
    spdx_tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in sorted({*NOTICE_NAMES, *dict(short_texts)})
    ]
    names = [
        (name, alias)
        for name, aliases in NOTICE_NAMES.items()
        for alias in (name, *aliases)
    ]
    notices = to_dataframe(
        names + [(name, f"a {alias}") for name, alias in names if name.startswith("CC")]
    )
    for phrases in (("", "the"), NOTICE_VERBS, NOTICE_SUBJECTS):
        prefixed_texts = [F.concat_ws(" ", F.lit(phrase), "text") for phrase in phrases]
        notices = notices.select(
            "license_id", F.explode(F.array(*prefixed_texts)).alias("text")
        )
    return to_dataframe(
        [*title_variants, *full_texts, *terms_only, *spdx_tags, RIGHTS_RESERVED_NOTICE]
    ).union(notices)


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the canonicalized text, or null if it is empty after canonicalization."""
    return _digest_lines(_normalize_lines(text))


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``known_licenses``.

    When a line starts with the prefix of a multi-line license, the span of paragraphs with that license's length is
    also checked. This finds complete licenses embedded in other text, such as code, regardless of line wrapping.

    ``known_licenses`` has ``license_id`` and ``text`` columns and defaults to the built-in catalog. Entries with a
    null in either column are ignored.

    Returns ``doc_id``, ``text_digest``, ``licenses`` (the sorted ids of all matches) and ``is_license`` (whether the
    full text is a license). Licenses with identical text are all reported. A null or empty text has a null digest and
    no licenses. The result is deduplicated on id and text, treating null ids as equal. Texts are never truncated, and
    only digests are shuffled.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    lines = F.col("lines")
    passage = F.col("passage")
    position = F.col("place")
    catalog = known_licenses.select(
        "license_id", _normalize_lines(sanitized_text()).alias("lines")
    )
    license_prefix = F.when(
        lines.rlike("[^\n]\n+[^\n]"),
        F.left(_canonicalize(lines), F.lit(_OPENING_LETTERS)),
    ).alias("opening")
    license_index = catalog.select(
        _digest_lines(lines).alias("digest"),
        "license_id",
        license_prefix,
        F.length(_canonicalize(lines)),
    )
    license_index, (digest_count, prefix_count) = checkpoint_measuring(
        license_index.toDF("digest", "license_id", "opening", "length")
        .dropna(subset=["digest", "license_id"])
        .distinct(),
        F.struct(F.count("*"), F.count("opening")),
    )
    if prefix_count > MOST_OPENINGS:
        raise ValueError(
            f"A catalogue may hold at most {MOST_OPENINGS} texts of several lines."
        )
    digests = license_index.select("digest", "license_id")
    prefixes = (
        license_index.dropna()
        .groupBy("opening")
        .agg(F.collect_set("length").alias("lengths"))
    )

    # Position 0 is the full text, followed by its lines in order.
    normalized = docs.select(
        "doc_id", text_hash(), _normalize_lines(sanitized_text()).alias("lines")
    )
    paragraphs = F.filter(
        F.split(lines, "\n\n+"),
        lambda paragraph: paragraph.contains("\n") & (paragraph != lines),
    )
    segmented = normalized.withColumn("each_line", F.split(lines, "\n"))
    segmented = segmented.withColumn(
        "passages", F.concat(F.array(lines), "each_line", paragraphs)
    )
    candidates = segmented.select(
        "doc_id",
        "text_hash",
        "each_line",
        F.posexplode_outer("passages").alias("place", "passage"),
    )
    passage_prefix = F.left(
        _canonicalize(F.left(passage, F.lit(3 * _OPENING_LETTERS))),
        F.lit(_OPENING_LETTERS),
    )
    candidates = candidates.withColumn(
        "opening", F.when(position.between(1, F.size("each_line")), passage_prefix)
    )
    candidates = candidates.join(F.broadcast(prefixes), "opening", "left")

    # A null length means the passage itself is hashed, rather than a span starting at it.
    candidates = candidates.withColumn(
        "length", F.explode_outer(F.concat(F.array(F.lit(None)), "lengths"))
    )
    length = F.col("length")
    span_digest = _digest_prefix(F.slice("each_line", position, length), length)
    digest = F.when(length.isNull(), _digest_lines(passage)).otherwise(span_digest)
    candidates = candidates.select(
        "doc_id", "text_hash", "place", digest.alias("digest")
    )
    is_full_text = position == 0
    matched = candidates.join(
        broadcast_if_small(digests, digest_count * _ROWS_PER_DIGEST), "digest", "left"
    )
    return (
        matched.filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("text_digest"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.bool_or(is_full_text & F.col("license_id").isNotNull()).alias(
                "is_license"
            ),
        )
        .drop("text_hash")
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright statements and list numbers, and keep only alphanumerics, "&" and newlines."""
    stripped = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT}{_HOLDERS}|{_LIST_NUMBER})", ""
    )
    return F.regexp_replace(stripped, r"[^\p{L}\p{N}&\n]+", "")


def _canonicalize(lines: Column) -> Column:
    replacements = {"\n": "", **EQUIVALENT_SPELLINGS}.items()
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, lines
    )


def _digest_lines(lines: Column) -> Column:
    return F.when(lines.rlike("[^\n]"), F.sha2(_canonicalize(lines), 256))


def _digest_prefix(line_array: Column, length: Column) -> Column:
    """Return the digest of the first ``length`` canonical characters, or null unless they end at a paragraph boundary."""
    delimited = _canonicalize(
        F.regexp_replace(
            F.concat(F.array_join(line_array, "\n"), F.lit("\n\n")), "\n\n+", "/"
        )
    )
    span = F.regexp_substr(delimited, F.format_string(r"\A(?:/?+[^/]){%d}+/", length))
    return F.sha2(F.replace(span, F.lit("/")), 256)
