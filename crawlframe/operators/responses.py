"""Validation of stored API responses, and flattening of records with an unknown schema.

Bodies are parsed in the JVM. That parser limits depth and length, rounds some numbers and rejects duplicate keys by
default, so bodies that it rejects or might alter fall back to an exact parser in Python. All other bodies stay in the
JVM. In both cases, a duplicate key takes its last value.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crawlframe.functions import exact_json
from crawlframe.functions.exact_json import JsonDocument
from crawlframe.functions.json import (
    as_array,
    as_object,
    describe,
    json_type,
    may_exceed_max_depth,
    may_be_lossy_as_variant,
    parse_json_strict,
)
from crawlframe.functions.text import is_non_empty

# The top-level key under which the search API lists its results.
RECORDS_KEY = "apps"

_EXACT_PARSE_SCHEMA = (
    "reason string, elements array<struct<record: string, "
    "fields: map<string, struct<json_type: string, text: string, items: int>>>>"
)

# Pickle the parser with the UDF, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(exact_json)


def validate_responses(responses: DataFrame, key: str = RECORDS_KEY) -> DataFrame:
    """Add a rejection ``reason`` and the array parsed from the top-level ``key`` of ``body``.

    The reason is ``empty``, ``invalid_json``, ``not_object`` or ``missing_key``. It is null if the key is present,
    regardless of its value. The array is in ``elements`` (JVM parser) or ``exact_elements`` (Python fallback);
    ``records`` handles both.
    """
    body = F.col("body")
    document = F.col("_document")
    members = F.col("_members")
    reason = (
        F.when(~is_non_empty(body), "empty")
        .when(document.isNull(), F.col("_exact.reason"))
        .when(members.isNull(), "not_object")
        .when(~F.map_contains_key(members, key), "missing_key")
    )
    elements = as_array(F.try_element_at(members, F.lit(key)))
    is_jvm_safe = ~may_be_lossy_as_variant(body) & ~may_exceed_max_depth(body)
    # Explode a single-element array so the optimizer doesn't parse the body again for the UDF argument.
    parsed = F.explode(F.array(F.when(is_jvm_safe, parse_json_strict(body))))
    return (
        responses.withColumn("_document", parsed)
        .withColumn("_exact", _parse_exact(F.when(document.isNull(), body), key))
        .withColumn("_members", as_object(document))
        .withColumns(
            {
                "reason": reason,
                "elements": elements,
                "exact_elements": F.col("_exact.elements"),
            }
        )
        .drop("_document", "_exact", "_members")
    )


def is_rejected() -> Column:
    """Return whether ``validate_responses`` rejected a response."""
    return F.col("reason").isNotNull()


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reason and raw body."""
    return validated.where(is_rejected()).select(
        "response_id", "search_term", "reason", "body"
    )


def records(validated: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Return one row per array element that is a JSON object, with its 1-based ``pos`` among all elements.

    ``record`` is the element as equivalent JSON text, and ``fields`` maps each key to its value's ``describe`` struct.
    ``with_rejects`` also keeps the rows and columns that ``rejects`` needs, so that a job can store both in one pass.
    """
    zipped = F.arrays_zip(
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("elements", "exact_elements")
        )
    )
    response_columns = [
        "response_id",
        "received_at",
        *(["search_term", "reason", "body"] if with_rejects else []),
    ]
    responses = validated.withColumn("body", F.when(is_rejected(), F.col("body")))
    elements = responses.select(
        *response_columns, F.posexplode_outer(zipped).alias("index", "element")
    )
    members = F.col("members")
    exact = F.col("element.exact_elements")
    is_record = members.isNotNull() | exact.isNotNull()
    return (
        elements.withColumn(
            "members", F.explode(F.array(as_object("element.elements")))
        )
        .where(is_record | is_rejected() if with_rejects else is_record)
        .select(
            *response_columns,
            (F.col("index") + 1).alias("pos"),
            F.coalesce(F.to_json(members), exact["record"]).alias("record"),
            F.coalesce(
                F.transform_values(members, lambda _, value: describe(value)),
                exact["fields"],
            ).alias("fields"),
        )
    )


def extract_titles() -> Column:
    """Return each element's ``title`` (null unless a string) in a validated response, or null if it has no array."""

    def get_title(element: Column) -> Column:
        title = F.try_element_at(as_object(element), F.lit("title"))
        return F.when(json_type(title) == "string", title.cast("string"))

    exact_titles = F.transform(
        "exact_elements", lambda element: _extract_title(element["fields"])
    )
    return F.coalesce(F.transform("elements", get_title), exact_titles)


def summarise_records(records_df: DataFrame) -> DataFrame:
    """Replace ``fields`` in the output of ``records`` with ``title`` (null unless a string) and ``field_count``."""
    return records_df.select(
        "response_id",
        "received_at",
        "pos",
        _extract_title(F.col("fields")).alias("title"),
        F.size("fields").alias("field_count"),
        "record",
    )


def explode_fields(records_df: DataFrame) -> DataFrame:
    """Return one row per record and ``field``, with its ``json_type`` and its value in the column for that type."""
    value_type = F.col("value.json_type")
    text = F.col("value.text")
    fields = records_df.select(
        "response_id",
        "received_at",
        "pos",
        F.explode_outer("fields").alias("field", "value"),
    )
    typed_columns = {
        "json_type": value_type,
        "text_value": F.when(value_type.isin("string", "boolean"), text),
        "number_value": F.when(value_type == "number", text.cast("double")),
        "items": F.col("value.items"),
    }
    return (
        fields.where(F.col("field").isNotNull())
        .withColumns(typed_columns)
        .drop("value")
    )


def pivot_fields(records_df: DataFrame) -> DataFrame:
    """Pivot the output of ``records`` to one string column per distinct key, most frequent first.

    The keys are collected to the driver to build the schema, so the input is read twice. Column names may differ only
    in case, so access the columns by position.
    """
    counts = (
        records_df.select(F.explode(F.map_keys("fields")).alias("key"))
        .groupBy("key")
        .count()
    )
    keys = [
        key
        for key, _ in sorted(
            counts.collect(), key=lambda row: (-row["count"], row["key"])
        )
    ]
    return records_df.select(
        *(F.try_element_at("fields", F.lit(key))["text"].alias(key) for key in keys)
    )


def _extract_title(fields: Column) -> Column:
    title = F.try_element_at(fields, F.lit("title"))
    return F.when(title["json_type"] == "string", title["text"])


def _parse_exact(body: Column, key: str) -> Column:
    """Parse a body in Python into a rejection ``reason`` or its array ``elements``, if any. Non-objects become null."""
    data_type = StructType.fromDDL(_EXACT_PARSE_SCHEMA)
    arrow_type = to_arrow_type(data_type)

    def parse_body(text: str) -> tuple[str | None, list | None]:
        try:
            document = JsonDocument(text)
        except ValueError:
            return "invalid_json", None
        members = document.fields(document.root)
        if members is None or key not in members:
            return "not_object" if members is None else "missing_key", None

        def parse_record(element: object) -> tuple | None:
            if (fields := document.fields(element)) is None:
                return None
            return document.source(element), [
                (name, document.describe(value)) for name, value in fields.items()
            ]

        elements = document.elements(members[key])
        return None, elements and list(map(parse_record, elements))

    @F.arrow_udf(data_type)
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else parse_body(text) for text in bodies.to_pylist()],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate the call in filters on its result.
    return parse_bodies.asNondeterministic()(F.make_valid_utf8(body))
