"""Declarative field extraction from an HTML column.

A field specifies an element path and what to extract from the target element. Values are returned raw: trimming,
number parsing and URL resolution are left to column expressions, so they run in the JVM.

    extract_html_fields("html", {"links": Each(Element("a"), {"href": Attribute("href"), "label": Text()})})
"""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from crawlframe.functions import markup
from crawlframe.functions.markup import DOCUMENT_ROOT, Element, Page


class Text:
    """The text of the element at ``path``, or null if not found. An empty path selects the container itself."""

    data_type = StringType()

    def __init__(self, *path: Element):
        self.path = path

    def read(self, page: Page, scope: int) -> str | None:
        target = page.descend(self.path, scope)
        return None if target is None else page.text(target)


class Attribute:
    """The attribute ``name`` of the element at ``path``, or null if the element or attribute is missing."""

    data_type = StringType()

    def __init__(self, name: str, *path: Element):
        self.name, self.path = name.lower(), path

    def read(self, page: Page, scope: int) -> str | None:
        target = page.descend(self.path, scope)
        return None if target is None else page.attribute(target, self.name)


class Exists:
    """Whether an element exists at ``path``."""

    data_type = BooleanType()

    def __init__(self, *path: Element):
        self.path = path

    def read(self, page: Page, scope: int) -> bool:
        return page.descend(self.path, scope) is not None


class Record:
    """A struct of named fields, all extracted from the same container."""

    def __init__(self, fields: "Fields"):
        self.fields = tuple(fields.values())
        self.data_type = StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        )

    def read(self, page: Page, scope: int) -> tuple:
        return tuple([field.read(page, scope) for field in self.fields])


class Each:
    """An array with one ``item`` (a field or mapping of fields) per matching element, in document order.

    If ``within`` is set, only its first match is searched, and the array is null if it has no match.
    """

    def __init__(
        self, element: Element, item: "Field | Fields", within: Element | None = None
    ):
        self.element = element
        self.item = Record(item) if isinstance(item, Mapping) else item
        self.path = (within,) if within else ()
        self.data_type = ArrayType(self.item.data_type)

    def read(self, page: Page, scope: int) -> list | None:
        target = page.descend(self.path, scope)
        return (
            None
            if target is None
            else [
                self.item.read(page, idx) for idx in page.find_all(self.element, target)
            ]
        )


Field = Text | Attribute | Exists | Record | Each
Fields = Mapping[str, Field]


def extract_html_fields(html: Column | str, fields: Fields) -> Column:
    """Extract ``fields`` into a struct in a single pass over each page. Null is treated as an empty page."""
    record = Record(fields)

    # Regular UDFs receive 100 rows per batch. With Arrow, each worker would hold up to 10,000 pages and their records
    # in memory for little benefit, since pages are parsed one at a time either way.
    @F.udf(record.data_type, useArrow=False)
    def read_page(body: str | None) -> tuple:
        return record.read(Page(body or ""), DOCUMENT_ROOT)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into downstream filters and parse pages twice.
    return read_page.asNondeterministic()(F.make_valid_utf8(html))


# Pickle both modules by value with the UDF, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
