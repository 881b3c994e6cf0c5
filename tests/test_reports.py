"""Test the reconciliation, author directory and rank report, and their output files, against hand-computed rows."""

import json

import pyarrow.parquet as pq

from crawlframe.plans import api, quotes, shops
from tests.support import (
    assert_same_rows,
    at,
    read_csv_rows,
    read_part_bytes,
    read_json_rows,
    write_tables,
)


def make_listing_html(*books, then=None):
    cards = (
        f'<article class="product_pod"><h3><a href="/{name}/index.html"></a></h3>'
        f'<p class="price_color">{price}</p></article>'
        for name, price in books
    )
    return "".join(cards) + (
        f'<li class="next"><a href="{then}"></a></li>' if then else ""
    )


def make_book_html(category):
    return f'<ul class="breadcrumb"><li>Home</li><li>Books</li><li>{category}</li></ul>'


def test_reconciliation_finds_missing_books_and_conflicts(spark, tmp_path, capsys):
    menu = '<ul class="nav-list"><ul><li><a href="sea">Mer é</a></li><li><a href="art">Art</a></li></ul></ul>'
    pages = {
        "": menu
        + make_listing_html(("sound", "£5"), ("dearer", "Ask us"), then="more"),
        "more": make_listing_html(("dearer", "£7"), ("unfiled", "£1")),
        "sea": make_listing_html(("sound", "£5"), ("hidden", "£2"), then="sea-2"),
        "sea-2": make_listing_html(("dearer", "£8"))
        + '<article class="product_pod"></article>',
        "art": make_listing_html(("dearer", "£7"), ("sound", "£5")),
        "sound/index.html": make_book_html("Art"),
        "hidden/index.html": make_book_html("Art"),
        "unfiled/index.html": make_book_html("Art"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        crawl_starts=[(1, "books", "http://s/"), (2, "books", "http://never/")],
        shop_pages=[
            (n, "s", f"http://s/{path}", at(0), 200, html)
            for n, (path, html) in enumerate(pages.items())
        ],
    )
    expected = [
        (1, "http://s/dearer/index.html", 2, 2, None, 8.0, "Mer é", None, True, False),
        (1, "http://s/hidden/index.html", 0, 1, None, 2.0, "Mer é", "Art", False, True),
        (1, "http://s/unfiled/index.html", 1, 0, 1.0, None, None, "Art", False, False),
        (1, "http://s/sound/index.html", 1, 2, 5.0, 5.0, "Mer é", "Art", False, False),
    ]
    assert_same_rows(
        shops.catalogue_reconciliation(spark, data_dir, str(tmp_path)), expected
    )
    written_rows = [
        (row["detail_url"], row["menu_category"])
        for row in read_csv_rows(tmp_path / "discrepancies")
    ]
    assert written_rows == [(row[1], row[6] or "") for row in expected[:3]]
    assert_same_rows(
        read_csv_rows(tmp_path / "route_coverage"),
        [("1", "1", "1", "2"), ("2", "0", "0", "0")],
    )
    assert "3 of 4 books" in capsys.readouterr().out


def test_author_directory_links_names_and_urls_transitively(spark, tmp_path):
    # (quote ID, scrape minute, author name, author URL)
    quote_rows = [
        (5, 0, " zoë a\N{NO-BREAK SPACE}", "u/blank"),
        (1, 1, "Zoë A", "u/full"),
        (2, 2, "Z. A.", "u/full"),
        (3, 3, "Z. A.", "u/later"),
        (4, 4, "Zoë A", ""),
        (6, 0, " ", "u/nameless"),
        (7, 0, "u/full", None),
        (8, 0, None, ""),
    ]
    details = {
        "bio": "Née ici",
        "born_date": None,
        "born_location": "",
        "death_date": "",
    }
    details_by_url = {
        "u/blank": details | {"bio": ""},
        "u/full": details,
        "u/later": details,
    }
    data_dir = write_tables(
        tmp_path / "in",
        quote_records=[
            (n, 1, "s", at(minute), None, name, url, None)
            for n, minute, name, url in quote_rows
        ],
        author_cache=[
            (url, at(0), cached_details)
            for url, cached_details in details_by_url.items()
        ],
    )
    expected = [
        (5, "Zoë A", 3, 3, 5, "u/full", details),
        (6, None, 0, 1, 1, None, None),
        (7, "u/full", 1, 0, 1, None, None),
    ]
    assert_same_rows(quotes.author_directory(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(read_json_rows(tmp_path / "directory"), expected)
    assert "Née ici".encode() in read_part_bytes(tmp_path / "directory")
    expected_quote_authors = [
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 5),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, None),
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "quote_authors").to_pylist(), expected_quote_authors
    )


def test_search_rank_report_classifies_all_rank_movements(spark, tmp_path):
    def make_body(*titles, extra=""):
        return (
            json.dumps({"hits": [{"title": title} for title in titles]})[:-1]
            + extra
            + "}"
        )

    # This number overflows a double, so only the exact parser can represent it.
    overflow_field = ', "size": 1e400'
    responses = [
        (9, "maps", at(0), make_body("old", "é")),
        (1, "maps", at(1), make_body("é", "falls", "rises", "leaves", "é")),
        *[
            (
                2,
                "maps",
                at(1),
                make_body("é", "rises", 7, "falls", "", extra=overflow_field),
            )
        ]
        * 2,
        (3, "maps", at(2), '{"hits": null}'),
        (4, "maps", at(3), '{"hits": {}' + overflow_field + "}"),
        (5, None, at(4), make_body("no term")),
        (6, "chess", at(0), make_body("only")),
        (7, "chess", at(1), make_body(extra=overflow_field)),
    ]
    data_dir = write_tables(tmp_path / "in", api_responses=responses)
    expected = [
        ("chess", "only", 1, 1 / 2, 1, 1.0, None, 1, "dropped"),
        ("maps", "é", 3, 1.0, 1, 4 / 3, 1, 1, "same"),
        ("maps", "rises", 2, 2 / 3, 2, 2.5, 2, 3, "up"),
        ("maps", "falls", 2, 2 / 3, 2, 3.0, 4, 2, "down"),
        ("maps", "", 1, 1 / 3, 5, 5.0, 5, None, "entered"),
        ("maps", "leaves", 1, 1 / 3, 4, 4.0, None, 4, "dropped"),
        ("maps", "old", 1, 1 / 3, 1, 1.0, None, None, "absent"),
    ]
    assert_same_rows(
        api.search_rank_report(spark, data_dir, str(tmp_path), key="hits"), expected
    )
    written_rows = [
        (row["title"], row["movement"])
        for row in read_csv_rows(tmp_path / "search_ranks")
    ]
    assert written_rows == [(row[1], row[-1]) for row in expected]
