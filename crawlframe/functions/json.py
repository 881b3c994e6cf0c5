"""Expressions for JSON with an unknown schema, represented as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader rejects nesting at _READER_DEPTH, and its variant functions can overflow the stack a bit earlier.
_READER_DEPTH, _SAFE_DEPTH = 1000, 200

# The first three letters of a variant's SQL type identify its JSON type; numbers are BIGINT, DECIMAL or DOUBLE.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json_strict(text: Column | str) -> Column:
    """Parse text into a variant, returning null unless the entire input is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    followed by its own hash as a sentinel, which is parsed as the second element only if nothing comes in between.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    # Bind the parsed pair to a lambda variable via a one-element array, so the text is parsed only once.
    return F.transform(F.array(wrapped), unwrap)[0]


def as_object(value: Column | str) -> Column:
    """Convert a JSON object to a map of keys to variants. Return null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column | str) -> Column:
    """Convert a JSON array to an array of variants. Return null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def describe(value: Column) -> Column:
    """Return a struct of a value's ``json_type``, ``text`` and ``items`` (the size of an array or object).

    ``text`` is the unquoted value for strings, null for JSON null, and serialized JSON for everything else.
    """

    def build_struct(kind: Column) -> Column:
        size = F.when(kind == "array", F.size(as_array(value))).when(
            kind == "object", F.size(as_object(value))
        )
        return F.struct(
            kind.alias("json_type"),
            value.cast("string").alias("text"),
            size.alias("items"),
        )

    return F.transform(F.array(json_type(value)), build_struct)[0]


def may_be_lossy_as_variant(text: Column) -> Column:
    """Check if JSON text may contain values a variant can't preserve: exponents, over 38 digits or lone surrogates."""
    high = r"\\u[dD][89abAB]\w\w"
    low = r"\\u[dD][c-fC-F]\w\w"
    has_lone_surrogate = text.contains("\\u") & text.rlike(
        rf"{high}(?!{low})|{low}(?<![^\\]{high}{low})"
    )
    return has_lone_surrogate | text.rlike(r"\d(?:[eE][+-]?\d++\s*+[,\]}]|[\d.]{38})")


def may_exceed_max_depth(text: Column) -> Column:
    """Check if JSON text may be nested too deeply for a variant.

    Wrapping such text in extra brackets pushes it over the JSON reader's depth limit, so it fails to parse.
    """
    opening, closing = (
        F.lit(bracket * (_READER_DEPTH - _SAFE_DEPTH)) for bracket in "[]"
    )
    has_many_brackets = F.regexp_count(text, F.lit(r"[\[{]")) > _SAFE_DEPTH
    return (
        has_many_brackets
        & F.json_array_length(F.concat(opening, text, closing)).isNull()
    )
