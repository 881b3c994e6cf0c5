"""Text expressions that are independent of the executor locale."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace, including non-breaking spaces; the highest is U+3000. Spark's trim only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_each(texts: Column | str) -> Column:
    """Strip each element of a string array, preserving order and duplicates."""
    return F.transform(texts, strip)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check if the text is neither null nor ``''``."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def item_or_empty(texts: Column | str, index: int) -> Column:
    """Return the element at a zero-based index: ``''`` if out of bounds, null if the array is null."""
    return F.when(as_column(texts).isNotNull(), null_to_empty(F.get(texts, index)))


def lower_case(text: Column | str) -> Column:
    """Convert text to lowercase using the Unicode root locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check if the text contains the literal keyword, ignoring case. Return false for null text."""
    # Unicode case folding would match a dotless i or a long s to the ASCII letter, so only enable it when needed.
    flags = "(?i)" if keyword.isascii() else "(?iu)"
    return as_column(text).isNotNull() & as_column(text).rlike(
        flags + re.escape(keyword)
    )


def matches_pattern(text: Column | str, pattern: str | None) -> Column:
    """Check if a Java regex matches anywhere in the text, ignoring case. Always true if no pattern is given."""
    return as_column(text).rlike(f"(?iU){pattern}") if pattern else F.lit(True)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def digest(text: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest to shuffle instead of the full text."""
    return F.unhex(F.sha2(text, 256))
