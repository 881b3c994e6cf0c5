"""Test that the live catalogue tracks price changes, removals and failed fetches regardless of batch order."""

import pyarrow.parquet as pq

from crawlframe.session import session_settings
from crawlframe.sources.tables import SCHEMAS
from crawlframe.streaming.catalogue import LiveCatalogue
from tests.scraper import Scraper
from tests.support import (
    assert_same_rows,
    at,
    corrupt_files,
    stopping_at_commit,
    write_tables,
)

# HTML templates for synthetic pages.
CARD_TEMPLATE = (
    '<article class="product_pod"><h3><a href="/{0}" title="{0}">T</a></h3><p class="price_color">£{1}</p>'
    '<p class="instock availability">In stock</p></article>'
)
BOOK_TEMPLATE = '<p class="instock availability">In stock ({} available)</p>'


def make_listing_fetch(minute, url, **prices):
    return (
        minute,
        "host",
        url,
        at(minute),
        200,
        "".join(CARD_TEMPLATE.format(*item) for item in prices.items()),
    )


def make_book_fetch(minute, url, stock, status=200):
    return minute, "host", url, at(minute), status, BOOK_TEMPLATE.format(stock)


def test_updates_and_removes_cards_and_details_across_interrupted_commit(
    spark, tmp_path
):
    catalogue = LiveCatalogue(spark, str(tmp_path / "out"))
    all_fetches = []

    def add_and_read(*fetches):
        all_fetches.extend(fetches)
        catalogue.add(spark.createDataFrame(list(fetches), SCHEMAS["shop_pages"]))
        return {
            row.title: (row.cards, row.price, row.stock)
            for row in catalogue.read().collect()
        }

    initial_fetches = (
        make_listing_fetch(10, "http://s/1", a=5, b=6),
        make_listing_fetch(11, "http://s/2", b=7, c=8),
        make_book_fetch(1, "http://s/a", 3),
    )
    assert add_and_read(*initial_fetches, make_book_fetch(2, "http://s/d", 4)) == {
        "a": (1, 5, 3),
        "b": (2, 7, 0),
        "c": (1, 8, 0),
    }

    snapshot = catalogue.read().collect()
    interrupted_fetch = make_listing_fetch(20, "http://s/2", x=1)
    with stopping_at_commit(2):
        add_and_read(interrupted_fetch)
    assert_same_rows(catalogue.read(), snapshot)
    add_and_read(
        make_listing_fetch(30, "http://s/2", d=9),
        make_book_fetch(31, "http://s/a", 3, status=503),
    )
    assert add_and_read(
        interrupted_fetch, make_listing_fetch(5, "http://s/1", y=2)
    ) == {"a": (1, 5, 0), "b": (1, 6, 0), "d": (1, 9, 4)}
    expected = Scraper(
        write_tables(tmp_path / "in", shop_pages=all_fetches)
    ).stream_live_catalogue()
    assert_same_rows(catalogue.read(), expected)


def test_batch_for_one_shop_does_not_read_other_shops_files(spark, tmp_path):
    catalogue = LiveCatalogue(spark, str(tmp_path))
    fetches = [
        make_listing_fetch(1, "http://a/", x=1),
        make_listing_fetch(2, "http://b/", y=2),
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "61"}):
        catalogue.add(spark.createDataFrame(fetches, SCHEMAS["shop_pages"]))
    other_shop_files = [
        part
        for part in tmp_path.rglob("part-*")
        if pq.read_table(part)[0][0].as_py().startswith("http://b/")
    ]
    original_contents = [part.read_bytes() for part in other_shop_files]
    assert len(other_shop_files) == 3
    corrupt_files(other_shop_files)
    catalogue.add(
        spark.createDataFrame(
            [make_listing_fetch(3, "http://a/", x=4)], SCHEMAS["shop_pages"]
        )
    )
    for part, content in zip(other_shop_files, original_contents):
        part.write_bytes(content)
    assert_same_rows(
        catalogue.read().select("title", "price"), [("x", 4.0), ("y", 2.0)]
    )
