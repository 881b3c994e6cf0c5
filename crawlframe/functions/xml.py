"""Expressions for escaping and unescaping XML attribute values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.text import as_column

# Escapes for double-quoted attributes. Parsers normalize unescaped tabs and line breaks to spaces, and escaping
# equals signs prevents a value from being mistaken for the start of another attribute.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"} | {
    char: f"&#{ord(char)};" for char in "\t\n\r="
}

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def escape_attribute(text: Column | str) -> Column:
    """Escape text for use as a single-line, double-quoted attribute value."""
    escaped = as_column(text)
    for char, entity in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return escaped


def attribute_value(markup: Column | str, name: str) -> Column:
    """Extract and unescape the attribute ``name`` written with ``escape_attribute``. Return null if it is missing."""
    prefix = f' {name}="'
    escaped = text = F.substring_index(F.substring_index(markup, prefix, -1), '"', 1)
    for char, entity in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.when(
        as_column(markup).contains(prefix),
        F.when(as_column(markup).contains("&"), text).otherwise(escaped),
    )


def fits_xml(*texts: Column | str) -> Column:
    """Check if all given strings and string arrays contain only valid XML 1.0 characters. Nulls count as valid."""
    return ~F.concat_ws("", *texts).rlike(_INVALID_XML_CHARS)
