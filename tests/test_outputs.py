"""What the jobs write and report, read the way other tools would read it."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from crawlframe.plans import api, crawl, jobs, prices, quotes, shops
from crawlframe.reporting import DataQualityError
from crawlframe.sources.files import read_csv, read_json, write_csv, write_json
from crawlframe.sources.graph_files import read_graph
from tests.awkward_data import TEXTS
from tests.scraper import Scraper, extract_author
from tests.support import (
    assert_same_rows,
    at,
    read_csv_rows,
    read_part_bytes,
    read_json_rows,
    write_tables,
)

RUN_TIME = datetime(2026, 3, 2, 9, 5, 7, 999999, timezone(timedelta(hours=2)))
RUN_TIMESTAMP = "20260302_070507"

VALID_LISTING_HTML = (
    '<article class="product_pod"><p class="star-rating Two"></p><h3><a href="b/index.html" title="Tide">T</a></h3>'
    '<p class="price_color">£5.00</p><p class="instock availability">In stock</p></article>'
)
VALID_BOOK_HTML = '<ul class="breadcrumb"></ul><div class="item active"></div><p class="instock availability">2 left</p>'


def folders(path):
    return {child.name for child in path.iterdir()}


@pytest.fixture
def sound_dir(spark, tmp_path_factory):
    pages = [
        ("http://s/", VALID_LISTING_HTML),
        ("http://s/b/index.html", VALID_BOOK_HTML),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        crawl_starts=[(1, "books", "http://s/")],
        shop_pages=[
            (number, "s", url, at(0), 200, html)
            for number, (url, html) in enumerate(pages)
        ],
    )


def test_csv_and_json_keep_every_text(spark, tmp_path):
    texts = [
        *TEXTS,
        None,
        "\r",
        "a\r",
        '""',
        ' "a" ',
        "#",
        "\x00",
        "\N{LINE SEPARATOR}",
        "long " * 100_000,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert (
        write_csv(rows, str(tmp_path), "csv")
        == write_json(rows, str(tmp_path), "json")
        == len(texts)
    )
    assert_same_rows(
        read_csv_rows(tmp_path / "csv"),
        [(str(n), t or "") for n, t in enumerate(texts)],
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv", rows.schema),
        [(n, t or None) for n, t in enumerate(texts)],
    )
    assert_same_rows(read_json_rows(tmp_path / "json"), enumerate(texts))
    assert_same_rows(
        read_json(spark, f"{tmp_path}/json", rows.schema), enumerate(texts)
    )
    assert "苔🦉".encode() in read_part_bytes(tmp_path / "json")


def test_an_export_replaces_only_its_own_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_csv(spark.range(5), str(tmp_path), "numbers")
    write_csv(spark.range(0), str(tmp_path), "numbers")
    assert read_part_bytes(tmp_path / "numbers") == b"id\n"
    for name in ("", ".", "..", "a/..", "_hidden"):
        with pytest.raises(ValueError):
            write_csv(spark.range(1), str(tmp_path), name)
    assert folders(tmp_path) == {"notes.txt", "numbers"}


@pytest.mark.parametrize("existing", ["books", "books/draft.txt", "books/.settings"])
def test_an_export_refuses_to_replace_what_is_no_export(spark, tmp_path, existing):
    (tmp_path / existing).parent.mkdir(exist_ok=True)
    (tmp_path / existing).write_text("kept")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "books")
    assert (tmp_path / existing).read_text() == "kept"


def test_book_catalogue_is_saved_in_order(
    spark, awkward_dir, tmp_path, distributed, capsys
):
    books = sorted(
        shops.book_catalogue(spark, awkward_dir, str(tmp_path)).collect(),
        key=lambda row: row[:2],
    )
    saved = [tuple(row.values()) for row in read_csv_rows(tmp_path / "catalogue")]
    assert saved == [
        tuple("" if value is None else str(value) for value in book) for book in books
    ]
    assert "only showing top 5 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [shops.book_catalogue, shops.card_validation, crawl.fetch_status_check]
)
def test_strict_mode_fails_on_faulty_input_only(spark, awkward_dir, sound_dir, job):
    job(spark, sound_dir, strict=True)
    with pytest.raises(DataQualityError):
        job(spark, awkward_dir, strict=True)


@pytest.mark.parametrize(
    ("job", "fault"),
    [
        (
            shops.category_report,
            "'start_id': 1, 'page_url': 'http://s/', 'pos': 2, 'fault': 'price'",
        ),
        (
            shops.market_report,
            "'start_id': 1, 'page_url': 'http://s/', 'pos': 2, 'fault': 'price'",
        ),
        (
            quotes.quote_corpus,
            "'start_id': 2, 'page_url': 'http://q/', 'pos': 2, 'fault': 'text'",
        ),
        (
            quotes.quote_graph,
            "'start_id': 2, 'page_url': 'http://q/', 'pos': 2, 'fault': 'text'",
        ),
    ],
)
def test_a_strict_crawl_names_its_fault_and_writes_nothing(spark, tmp_path, job, fault):
    def sites(name, second_card, second_quote):
        listing = (
            '<ul class="nav-list"><ul><li><a href="/">All</a></li></ul></ul>'
            + VALID_LISTING_HTML
            + second_card
        )
        return write_tables(
            tmp_path / name,
            crawl_starts=[(1, "books", "http://s/"), (2, "quotes", "http://q/")],
            shop_pages=[(1, "s", "http://s/", at(0), 200, listing)],
            quote_pages=[
                (
                    1,
                    "q",
                    "http://q/",
                    at(0),
                    200,
                    f'<div class="quote"><span class="text">Hm</div>{second_quote}',
                )
            ],
        )

    sound = sites("sound", "", "")
    output = tmp_path / "out"
    assert_same_rows(
        job(spark, sound, str(output), strict=True),
        getattr(Scraper(sound), job.__name__)(),
    )
    written = set(output.rglob("*"))
    with pytest.raises(DataQualityError, match=fault):
        job(
            spark,
            sites(
                "faulty",
                VALID_LISTING_HTML.replace("5.00", "Ask"),
                '<div class="quote">',
            ),
            str(output),
            strict=True,
        )
    assert set(output.rglob("*")) == written


@pytest.mark.parametrize(
    "job",
    [
        crawl.base_url_crawl,
        shops.market_report,
        jobs.job_report,
        quotes.quote_corpus,
        quotes.quote_graph,
    ],
)
def test_a_crawl_takes_a_base_address(spark, tmp_path, job):
    def page(number):
        posting = f'<div class="card-content"><h2 class="title">Python {number}</h2><a href="apply">Apply</a></div>'
        quote = f'<div class="quote"><span class="text">Q{number}</span><a href="author/ann">Ann</a></div>'
        html = f'{VALID_LISTING_HTML}{posting}{quote}<li class="next"><a href="list/{number + 1}">'
        return number, "s", f"http://s/site/list/{number}", at(0), 200, html

    starts = [
        (number, kind, "http://s/site/list/1")
        for number, kind in enumerate(("books", "jobs", "quotes"))
    ]
    pages = list(map(page, (1, 2, 3)))
    data_dir = write_tables(
        tmp_path,
        crawl_starts=starts,
        shop_pages=pages,
        board_pages=pages,
        quote_pages=pages,
    )
    expected, by_default = (
        list(getattr(Scraper(data_dir, base), job.__name__)())
        for base in ("http://s/site/", None)
    )
    assert expected != by_default
    assert_same_rows(job(spark, data_dir, base_url="http://s/site/"), expected)


def test_every_card_is_either_sound_or_quarantined(spark, awkward_dir, tmp_path):
    faulty = {
        row[:2]
        for row in shops.card_validation(spark, awkward_dir, str(tmp_path)).collect()
    }
    cards = Scraper(awkward_dir).product_cards()
    quarantine = pq.read_table(tmp_path / "quarantine")
    assert_same_rows(
        pq.read_table(tmp_path / "sound_cards").to_pylist(),
        [c for c in cards if c[:2] not in faulty],
    )
    assert_same_rows(
        quarantine.drop(["problems"]).to_pylist(), [c for c in cards if c[:2] in faulty]
    )
    assert all(quarantine["problems"].to_pylist())


def test_pages_to_fetch_again_are_listed(spark, awkward_dir, tmp_path):
    crawl.fetch_status_check(spark, awkward_dir, str(tmp_path))
    pages = [
        (kind, page)
        for kind, site in Scraper(awkward_dir).sites.items()
        for page in site.values()
    ]
    expected = [
        (kind, page["host"], page["url"], page["status"])
        for kind, page in pages
        if page["status"] != 200
    ]
    assert_same_rows(pq.read_table(tmp_path / "refetch").to_pylist(), expected)


def test_category_report_saves_books_ranking_and_failures(spark, tmp_path, capsys):
    def menu(*names):
        return '<ul class="nav-list"><ul>' + "".join(
            f'<li><a href="{name}">{name}</a></li>' for name in names
        )

    pages = {
        "": (203, menu("dear", "cheap", "down", "gone")),
        "dear": (
            200,
            VALID_LISTING_HTML.replace("5.00", "80")
            + '<li class="next"><a href="down">',
        ),
        "cheap": (200, VALID_LISTING_HTML * 2),
        "down": (503, menu("cheap")),
    }
    data_dir = write_tables(
        tmp_path / "in",
        crawl_starts=[
            (1, "books", "http://s/"),
            (2, "books", "http://s/down"),
            (3, "books", "http://s/gone"),
        ],
        shop_pages=[
            (n, "s", f"http://s/{path}", at(0), *page)
            for n, (path, page) in enumerate(pages.items())
        ],
    )
    shops.category_report(spark, data_dir, str(tmp_path), top=1)
    assert Counter(
        row["category"] for row in read_csv_rows(tmp_path / "books_by_category")
    ) == {"dear": 1, "cheap": 2}
    assert [
        row["category"] for row in read_csv_rows(tmp_path / "category_ranking")
    ] == ["dear", "cheap"]
    assert [row["category"] for row in read_csv_rows(tmp_path / "top_categories")] == [
        "dear"
    ]
    failures = [
        ("1", "dear", "http://s/down", "503"),
        ("1", "down", "http://s/down", "503"),
        ("1", "gone", "http://s/gone", ""),
        ("2", "", "http://s/down", "503"),
        ("3", "", "http://s/gone", ""),
    ]
    assert_same_rows(read_csv_rows(tmp_path / "failed_pages"), failures)
    assert "4 categories and 3 books found; 5 pages failed." in capsys.readouterr().out


def test_market_report_saves_its_tables(spark, awkward_dir, tmp_path):
    report = shops.market_report(spark, awkward_dir, str(tmp_path), threshold=30.0)
    figures = {(section, item): figure for section, item, figure in report.collect()}
    books = read_csv_rows(tmp_path / "books")
    assert list(books[0]) == [
        "title",
        "price",
        "rating",
        "stock",
        "category",
        "detail_url",
    ]
    assert len(books) == figures["books", 0]
    assert sum(float(book["price"] or 0) > 30 for book in books) == figures["alerts", 0]
    assert_same_rows(
        read_csv_rows(tmp_path / "out_of_stock_books"),
        [book for book in books if book["stock"] == "0"],
    )
    means = [
        (int(row["rating"]), float(row["mean_price"]))
        for row in read_csv_rows(tmp_path / "mean_price_by_rating")
    ]
    assert means == sorted(
        (item, figure)
        for (section, item), figure in figures.items()
        if section == "mean_price"
    )
    assert (
        read_part_bytes(tmp_path / "mean_price_by_category")
        == b"category,priced,mean_price\n"
    )
    assert read_part_bytes(tmp_path / "price_stats_by_category").endswith(
        b"mean_price,median_price\n"
    )
    bins = [int(row["books"]) for row in read_csv_rows(tmp_path / "price_histogram")]
    assert bins == [figures["histogram", number] for number in range(1, 21)]
    points = read_csv_rows(tmp_path / "rating_price_points")
    assert sum(int(point["books"]) for point in points) == sum(
        bool(b["price"] and b["rating"]) for b in books
    )


def test_job_report_patterns_change_only_the_preview(
    spark, awkward_dir, tmp_path, capsys
):
    found = jobs.job_report(
        spark,
        awkward_dir,
        str(tmp_path),
        run_time=RUN_TIME,
        city="HAVEN$",
        contract="time",
    )
    expected = Scraper(awkward_dir).job_report()
    assert_same_rows(found, expected)
    assert folders(tmp_path) == {
        f"jobs_raw_{RUN_TIMESTAMP}",
        f"jobs_clean_{RUN_TIMESTAMP}",
        f"job_counts_{RUN_TIMESTAMP}",
    }
    saved = [
        tuple(row.values())
        for row in read_csv_rows(tmp_path / f"jobs_clean_{RUN_TIMESTAMP}")
    ]
    assert saved == [tuple(value or "" for value in job) for job in expected]
    assert {
        tuple(row.values())[:3]
        for row in read_json_rows(tmp_path / f"jobs_raw_{RUN_TIMESTAMP}")
    } == {j[:3] for j in expected}
    counts = [
        (row["label"], int(row["jobs"]))
        for row in read_csv_rows(tmp_path / f"job_counts_{RUN_TIMESTAMP}")
    ]
    assert (
        counts
        == Counter(j[6] for j in expected).most_common()
        + Counter(j[2] for j in expected).most_common()
    )
    matches = sum(job[2] == "Newhaven" and "Time" in job[6] for job in expected)
    assert matches and f"\n{matches} jobs match the search" in capsys.readouterr().out


def test_absent_and_empty_patterns_filter_nothing(spark, awkward_dir):
    found = jobs.search_jobs(spark, awkward_dir, city="").collect()
    assert {row.posting_id for row in found} == {
        row.posting_id for row in jobs.job_dedup(spark, awkward_dir).collect()
    }
    assert sum(row.in_preview for row in found) == 10


def test_quote_corpus_is_saved_as_nested_json(spark, awkward_dir, tmp_path, capsys):
    corpus = quotes.quote_corpus(
        spark, awkward_dir, str(tmp_path), run_time=RUN_TIME
    ).collect()
    assert_same_rows(read_json_rows(tmp_path / f"quotes_{RUN_TIMESTAMP}"), corpus)
    assert "“Say".encode() in read_part_bytes(tmp_path / f"quotes_{RUN_TIMESTAMP}")
    assert f"{len(corpus)} quotes saved." in capsys.readouterr().out


def test_quote_graph_saves_three_outputs_under_one_stamp(spark, awkward_dir, tmp_path):
    edges = quotes.quote_graph(
        spark, awkward_dir, str(tmp_path), run_time=RUN_TIME
    ).collect()
    assert folders(tmp_path) == {
        f"quotes_{name}_{RUN_TIMESTAMP}" for name in ("full", "graphml", "gexf")
    }
    for document in ("graphml", "gexf"):
        saved = read_graph(
            spark, f"{tmp_path}/quotes_{document}_{RUN_TIMESTAMP}"
        ).filter("element = 'edge'")
        assert_same_rows(
            saved.select("src", "dst"),
            [edge[:2] for edge in edges if "\x0b" not in edge.src + edge.dst],
        )
    scraper = Scraper(awkward_dir)
    by_url = [
        (*quote[:-1], extract_author(scraper.sites["quotes"].get(quote[5])))
        for quote in scraper.quote_corpus()
    ]
    assert_same_rows(read_json_rows(tmp_path / f"quotes_full_{RUN_TIMESTAMP}"), by_url)


def test_api_ingest_saves_all_records_and_the_rejects(spark, tmp_path):
    records = [
        {"title": "Thé", "a.b": [1, None]},
        {"title": "Thé", "Title": 2.5, "ok": True},
        {"title": None},
    ]
    bodies = [json.dumps({"the items": records}), '{"apps": [] }']
    data_dir = write_tables(
        tmp_path / "in",
        api_responses=[(n, None, at(0), body) for n, body in enumerate(bodies)],
    )
    firsts = api.api_ingest(spark, data_dir, str(tmp_path), key="the items")
    assert_same_rows(firsts.select("pos", "title"), [(1, "Thé"), (3, None)])
    assert read_json_rows(tmp_path / "records_json") == records
    assert "Thé".encode() in read_part_bytes(tmp_path / "records_json")
    assert read_csv_rows(tmp_path / "records_csv") == [
        {"title": "Thé", "Title": "", "a.b": "[1,null]", "ok": ""},
        {"title": "Thé", "Title": "2.5", "a.b": "", "ok": "true"},
        {"title": "", "Title": "", "a.b": "", "ok": ""},
    ]
    assert_same_rows(
        read_json_rows(tmp_path / "rejects"), [(1, None, "missing_key", bodies[1])]
    )


def test_every_key_gets_a_csv_column(spark, tmp_path):
    records = [
        {f"key {number}": number for number in range(first, first + 400)}
        for first in (0, 400, 800)
    ]
    data_dir = write_tables(
        tmp_path / "in", api_responses=[(1, None, at(0), json.dumps({"apps": records}))]
    )
    api.api_ingest(spark, data_dir, str(tmp_path))
    saved = read_csv_rows(tmp_path / "records_csv")
    assert [len(row) for row in saved] == [1200] * 3
    assert [
        {key: int(value) for key, value in row.items() if value} for row in saved
    ] == records


def test_catalogue_market_report_saves_its_tables(spark, awkward_dir, tmp_path, capsys):
    figures = sorted(
        shops.catalogue_market_report(spark, awkward_dir, str(tmp_path)).collect()
    )
    books = list(Scraper(awkward_dir).full_catalogue())
    sold_out = [book[:1] for book in books if book[7] == 0]
    uncategorised = sum(book[6] is None for book in books)
    assert [
        row["category"] for row in read_csv_rows(tmp_path / "category_figures")
    ] == [row.category for row in figures]
    assert_same_rows(
        [(row["detail_url"],) for row in read_csv_rows(tmp_path / "books")],
        [book[:1] for book in books],
    )
    assert_same_rows(
        [
            (row["detail_url"],)
            for row in read_csv_rows(tmp_path / "out_of_stock_books")
        ],
        sold_out,
    )
    assert sum(
        int(p["books"]) for p in read_csv_rows(tmp_path / "rating_price_points")
    ) == sum(None not in b[2:4] for b in books)
    assert (
        f"{len(books)} books, {len(sold_out)} out of stock, {uncategorised} without a"
        in capsys.readouterr().out
    )


def test_the_field_audit_is_saved_and_names_the_last_filled_run(
    spark, tmp_path, capsys
):
    listings = [
        (run, run, "s", at(run), "Tide", 5.0, 3, stock, None, "u")
        for run, stock in enumerate([4, 2, 0, None], 1)
    ]
    crawl.field_coverage_audit(
        spark, write_tables(tmp_path / "in", book_listings=listings * 2), str(tmp_path)
    )
    stock = [
        tuple(row.values())[2:]
        for row in pq.read_table(tmp_path / "field_coverage").to_pylist()
        if row["field"] == "stock"
    ]
    filled = ("stock", 1, 1, False)
    blank = ("stock", 1, 0, True)
    assert_same_rows(
        stock, [(1, *filled, None), (2, *filled, 1), (3, *blank, 2), (4, *blank, 2)]
    )
    assert "|books|category|4|4|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (prices.category_ranking, ["run_id", "place"]),
        (prices.mean_price_by_rating, ["run_id", "rating"]),
        (prices.category_price_stats, ["category"]),
    ],
)
def test_summaries_are_saved_in_order_with_a_header(
    spark, data_dir, tmp_path, distributed, job, order
):
    summary = job(spark, data_dir, str(tmp_path))
    assert read_part_bytes(tmp_path / job.__name__).startswith(
        ",".join(summary.columns).encode() + b"\n"
    )
    expected = [list(map(str, row)) for row in sorted(summary.select(*order).collect())]
    assert [
        [row[name] for name in order] for row in read_csv_rows(tmp_path / job.__name__)
    ] == expected


def test_price_alerts_say_when_there_are_none(spark, awkward_dir, capsys):
    assert prices.price_alerts(spark, awkward_dir, threshold=199.99).isEmpty()
    assert "No book costs more than 199.99." in capsys.readouterr().out
