"""URL resolution and validation per RFC 3986. No percent-encoding or other normalization is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.text import as_column

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"\A(?:{_SCHEME})?+(?://)?+[^/?#]*+"
_ORIGIN_PATH_REST = rf"(?s)({_ORIGIN})/([^?#]*)(.*)"
_DOT_SEGMENT = rf"{_ORIGIN}[^?#]*?/\.\.?(?:[/?#]|\z)"


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL. Return null if ``href`` is null.

    Links with a non-HTTP(S) scheme, such as ``mailto:``, are returned unchanged.
    """
    base, href = as_column(base), as_column(href)
    base_prefix = (
        F.when(href.startswith("//"), F.regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(href.startswith("/"), F.regexp_extract(base, _ORIGIN, 0))
        .when(href.startswith("?"), F.regexp_extract(base, r"\A[^?#]*", 0))
        .when(href.startswith("#") | (href == ""), F.substring_index(base, "#", 1))
        .when(href.rlike(rf"\A{_SCHEME}"), "")
        .otherwise(F.regexp_replace(base, rf"(?s)({_ORIGIN}(?:[^?#]*(?=/))?).*", "$1/"))
    )
    has_web_path = href.rlike(rf"\A(?:(?i:https?:)|(?!{_SCHEME})[^?#])")

    def normalize_path(url: Column) -> Column:
        needs_normalization = (
            url.contains("/.") & url.rlike(_DOT_SEGMENT) & has_web_path
        )
        return F.when(needs_normalization, _remove_dot_segments(url)).otherwise(url)

    # Bind the concatenated URL to a lambda variable via a one-element array, so it is evaluated only once.
    return F.transform(F.array(F.concat(base_prefix, href)), normalize_path)[0]


def resolve_base_url(base_url: str | None, page_url_col: str) -> Column:
    """Return the base URL for resolving a page's links: ``base_url`` if set, otherwise the page's own URL."""
    return F.lit(base_url) if base_url else F.col(page_url_col)


def site_root(url: Column | str) -> Column:
    """Return a URL's scheme and authority, followed by ``/``."""
    return F.concat(F.regexp_extract(url, _ORIGIN, 0), F.lit("/"))


def extract_site_section(url: Column | str) -> Column:
    """Extract the URL prefix through its first directory, which identifies the storefront on a marketplace."""
    return F.regexp_extract(url, rf"{_ORIGIN}(?:/[^/?#]*+(?=/))?", 0)


def is_valid_url(url: Column | str) -> Column:
    """Check if a URL has both a scheme and an authority."""
    return as_column(url).isNotNull() & as_column(url).rlike(rf"\A{_SCHEME}//[^/?#]")


def valid_url_or_null(url: Column | str) -> Column:
    """Return the URL if it has both a scheme and an authority, otherwise null."""
    return F.when(is_valid_url(url), as_column(url))


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(?:\A|/)\.\.?\z", "$0/"), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.concat(origin, F.lit("/"), F.array_join(resolved, "/"), suffix)
