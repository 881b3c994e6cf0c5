"""Record extraction from any site, using caller-defined container and field selectors."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.html import Attribute, Each, Fields, Text
from crawlframe.functions.markup import Element
from crawlframe.functions.text import strip, strip_each
from crawlframe.operators.pages import extract_records
from crawlframe.sources.tables import read_table, spread

BODY = Element("body")
ARTICLE_FIELDS = {
    "heading": Text(Element("article"), Element("h1")),
    "advert": Text(Element("div", "ad")),
    "first_href": Attribute("href", Element("a")),
    "menu": Each(Element("a", inside=Element("li", inside=Element("nav"))), Text()),
    "first_paragraph": Text(Element("p")),
}


def selector_extraction(
    spark: SparkSession,
    data_dir: str,
    container: Element = BODY,
    fields: Fields = ARTICLE_FIELDS,
) -> DataFrame:
    """Extract one record per container element from each page in ``pages``, stripping whitespace from text fields.

    By default, extracts the heading, advert, first link, menu and first paragraph of each page's body.
    """
    pages = spread(read_table(spark, data_dir, "pages")).select("page_id", "html")
    text_columns = {
        name: strip(name) for name, field in fields.items() if isinstance(field, Text)
    }
    text_array_columns = {
        name: strip_each(name)
        for name, field in fields.items()
        if isinstance(field, Each) and isinstance(field.item, Text)
    }
    return extract_records(pages, container, fields).withColumns(
        text_columns | text_array_columns
    )
