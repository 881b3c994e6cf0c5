"""A small synthetic data set in which almost every row is an edge case.

All of it is made up for the tests, including the mojibake and the malformed HTML. Values are sampled with a fixed
seed from short lists of edge cases, which produces many combinations and frequent ties on keys and timestamps.
"""

import json
import random

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
NBSP = "\N{NO-BREAK SPACE}"
TEXTS = [
    "",
    " ",
    "Plain",
    "plain",
    f"{NBSP}Plain\n",
    'a,"b"\\',
    "two\r\nlines",
    "<&>\t'",
    "Itâ€™s",
    "苔🦉",
    "ｚ",
    "null",
]
PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -4.0,
    0.1 + 0.2,
    50.0,
    50.0,
    50.0,
    50.01,
    73.25,
    1e-7,
    199.99,
]
STATUSES = [200] * 14 + [203, 302, 404, 429, 500, None]


def generate_tables() -> dict[str, list[tuple]]:
    draw = random.Random(7)
    return {
        "crawl_starts": _starts(),
        "crawl_runs": [(1, at(0.51)), (2, at(0.505)), (3, at(20160)), (77, at(9))],
        "shop_pages": _make_fetch_log(draw, _make_shop_pages),
        "board_pages": _make_fetch_log(draw, _make_board_pages),
        "quote_pages": _make_fetch_log(draw, _make_quote_pages),
        "pages": _make_articles(),
        "api_responses": _with_duplicates(draw, _responses(draw)),
        "book_listings": _with_duplicates(
            draw,
            [_make_listing(draw, listing_id) for listing_id in range(500)]
            + _make_degenerate_listings(),
        ),
        "job_postings": _with_duplicates(
            draw, [_make_posting(draw, posting_id) for posting_id in range(300)]
        ),
        "quote_records": [_make_quote(draw, quote_id) for quote_id in range(260)],
        "author_cache": [
            (
                "u/0",
                at(-5),
                {
                    "bio": "Wrote\nmuch",
                    "born_date": "1900",
                    "born_location": "in X",
                    "death_date": "",
                },
            ),
            (
                "u/1",
                at(-5),
                {
                    "bio": None,
                    "born_date": "1901",
                    "born_location": None,
                    "death_date": None,
                },
            ),
            ("u/2", at(-5), None),
            (
                "",
                at(-5),
                {
                    "bio": "Nobody",
                    "born_date": "",
                    "born_location": "",
                    "death_date": "",
                },
            ),
            ("http://q.test/author/1", at(-5), None),
        ],
    }


def _with_duplicates(draw, rows):
    rows = rows + draw.sample(rows, len(rows) // 8)
    draw.shuffle(rows)
    return rows


def _starts():
    paths_by_kind = {
        "books": [
            "all/0",
            "all/0",
            "all/9",
            "all/19",
            "loop/0",
            "sea/0",
            "sea/1",
            "ink/0",
            "ink/1",
            "never",
        ],
        "jobs": ["list?p=0", "list?p=3", "list?p=5", "never"],
        "quotes": ["page/0/", "page/2/", "page/5/"],
        "films": ["all/0"],
    }
    hosts = {"books": "s.test", "jobs": "j.test", "quotes": "q.test", "films": "s.test"}
    starts = [
        (kind, f"http://{hosts[kind]}/{path}")
        for kind, paths in paths_by_kind.items()
        for path in paths
    ]
    return [(100 - index, kind, url) for index, (kind, url) in enumerate(starts)]


def _make_fetch_log(draw, make_pages):
    """Simulate one full and one partial crawl, including fetch times that tie or are exactly an hour apart."""
    pages = list(make_pages(draw)) + [
        page for page in make_pages(draw) if draw.random() < 0.4
    ]
    rows = []
    for fetch_id, (url, html) in enumerate(pages):
        always_succeeds = "/all/" in url or "/loop/" in url
        status = 200 if always_succeeds else draw.choice(STATUSES)
        body = (
            html
            if always_succeeds
            else draw.choice(
                [html] * 12 + [None, "", html[: html.rfind("<", 0, len(html) // 2)]]
            )
        )
        fetched_at = at(draw.choice([0, 30, 60, 60.01, 90, 1439, 3000]))
        rows.append((fetch_id, url.split("/")[2], url, fetched_at, status, body))
    return _with_duplicates(draw, rows)


def _random_markup(draw, *fragments):
    """Concatenate one random variant of each HTML fragment, favouring the first variant."""
    return "".join(
        variants[0] if draw.random() < 0.55 else draw.choice(variants)
        for variants in fragments
    )


def _pager_html(href):
    if href is None:
        return ""
    return f'<ul><li class="previous"><a href="x">back<LI class="next on"><A HREF="{href}">on</ul>'


def _card_html(draw):
    book_id = draw.randrange(14)
    title = draw.choice(["Tide", " Tide ", "A &amp; B &gt; C", "", "x > y"])
    href = draw.choice(
        [
            "../b/{}/index.html",
            "/b/./{}/index.html",
            "//s.test/b/{}/index.html",
            "/sea/{}",
        ]
    ).format(book_id)
    prices = [
        "Â£9.",
        "&pound;50",
        " £.5\n",
        "-£3",
        "£1,234.50",
        "Ask us",
        "",
        "1e3",
        "nan",
        "£٣",
    ]
    rating_classes = [
        "star-rating",
        "Two star-rating",
        " star-rating  Five big",
        "star-rating one",
        "badge",
    ]
    stocks = [
        "In stock",
        "3 of 12",
        "0",
        "9223372036854775807",
        "9223372036854775808",
        "007",
    ]
    return _random_markup(
        draw,
        [
            '<article class="product_pod">',
            "<ARTICLE CLASS=product_pod>",
            "<article class='new product&#95;pod'>",
        ],
        [
            f'<p class="star-rating {draw.choice(["One", "Three", "Four"])}"></p>',
            "<p></p>",
        ]
        + [f'<p class="{classes}"></p>' for classes in rating_classes],
        [
            f'<h3><a title="{title}" href="{href}">t</a></h3>',
            f"<h3><a href={href}>t</h3>",
            "<h3>t</h3>",
            "",
        ]
        + [
            '<h3><a title="Lost">t</a></h3>',
            f'<h3></h3><h3><a title="Late" href="{href}">t</a></h3>',
        ],
        [
            f'<p class="price_color">£{draw.randrange(2000, 8000) / 100}</p>',
            '<p class="old_price_color">£1</p>',
        ]
        + [f'<p class="sale price_color">{price}</p>' for price in prices],
        [
            '<p class="instock availability"><i></i>(4 left)</p>',
            '<p class="availability instock">5</p>',
        ]
        + [f'<p class="instock  availability">{stock}</b></p>' for stock in stocks],
        ["</article>"] * 4 + [""],
    )


def _make_shop_pages(draw):
    menu = (
        '<ul class="nav nav-list"><li><a href="/all/0">All</a><ul><li><a href="/ink/0"> Sea </a><li><a>Soon</a>'
        '<li>More<ul><li><a href="../loop/1">Loop</a></ul><li><a href="/sea/0">Sea&nbsp;</a><li><a href="/ink/0"></a>'
        '<li><a href="/gone">Gone</a><li><a href="/all/18">ｚ</a><li><a href="/all/18">🦉</a></ul></ul>'
    )
    decoy = '<article class="product_pod"><li class="next"><a href="/decoy">'
    for category, page_count, final_next_href in (
        ("all", 20, None),
        ("loop", 3, "1"),
        ("sea", 4, "4"),
        ("ink", 3, ""),
    ):
        for page_no in range(page_count):
            cards = "".join(_card_html(draw) for _ in range(draw.randrange(5)))
            pager = _pager_html(
                page_no + 1 if page_no + 1 < page_count else final_next_href
            )
            yield f"http://s.test/{category}/{page_no}", f"<!-- {decoy} --><script>'{decoy}'</script>{menu}{cards}{pager}"
    for book_id in range(12):
        html = _random_markup(
            draw,
            [
                '<meta name="description" content="\n Long &quot;tale&quot; ">',
                '<meta name="description">',
                "<br>",
            ],
            [
                '<ul class="breadcrumb"><li>a</li><li>b</li><li> Sea </li><li>Tide</li></ul>',
                "<br>",
            ]
            + [
                '<ul class="breadcrumb"><li>a<li>b<li>c<li>d</ul>',
                '<ul class="breadcrumb"><li>a</li></ul>',
            ],
            [
                '<div class="item active"><img src="../../c.jpg"/></div>',
                '<div class="item active"><img></div>',
            ]
            + ['<div class="active item"><img src="x"></div>'],
            [
                '<p class="instock availability">3 of 12</p>',
                '<p class="instock availability">None</p>',
                "<br>",
            ],
            ["", _card_html(draw)],
        )
        yield f"http://s.test/b/{book_id}/index.html", html


def _make_board_pages(draw):
    for page_no in range(7):
        cards = [
            _random_markup(
                draw,
                ['<div class="card-content">'],
                [
                    '<h2 class="title">Python Cook</h2>',
                    '<h2 class="title"> Cook </h2>',
                    '<h2 class="subtitle">Py</h2>',
                ],
                [
                    '<h3 class="company">A &amp; B</h3>',
                    '<h3 class="company">a <em>&amp;</em> b</h3>',
                    "",
                ],
                [
                    '<p class="location">\n Newhaven </p>',
                    '<p class="location">Remote</p>',
                    '<p class="location">Open',
                ],
                ["<time>on 2026-14-37T1</time>", "<time>today</time>", ""],
                [
                    f'<p class="description">{text}</p>'
                    for text in ("PYTHON, part-time", "subcontractor", "Full-Time")
                ],
                [
                    '<a href="h">How to Apply</a><a href="?id=1&amp;b=2">Apply</a>',
                    '<a href="x"> Apply </a>',
                ]
                + [
                    '<a href="mailto:a@j.test"><b>App</b>ly</a>',
                    '<a>Apply</a><a href="y">Apply</a>',
                ],
                ["</div>"],
            )
            for _ in range(draw.randrange(8))
        ]
        yield f"http://j.test/list?p={page_no}", "<body>" + "".join(
            cards
        ) + _pager_html(f"?p={(page_no + 1) % 7}")


def _make_quote_pages(draw):
    for page_no in range(7):
        blocks = [
            _random_markup(
                draw,
                ['<div class="quote">'],
                [
                    f'<span class="text"> “Say\n{draw.randrange(20)}” </span>',
                    '<span class="text">Ann</span>',
                    "",
                ]
                + ['<span class="text">a\x0bb</span>'],
                [
                    f'<small class="author">{draw.choice(["Ann", "Bo", "Cy", "Di"])}</small>',
                    "",
                ],
                [
                    f'<a href="../../author/{draw.randrange(8)}">life</a>',
                    "<a>life</a>",
                    "",
                    "",
                ],
                [
                    "",
                    '<a class="tag" href="/page/1/">Ann</a>',
                    '<a class="tag"> sea </a>' * 2,
                    '<a class="tag"></a>',
                ],
                ["</div>"],
            )
            for _ in range(8)
        ]
        pager = _pager_html(f"../{page_no + 1}/")
        yield f"http://q.test/page/{page_no}/", "".join(
            blocks
        ) + '<a class="tag" href="">stray</a>' + pager
    for page_no in range(7):
        bio = f'<div class="author-description"><p> Life &#{233 + page_no}; </div>'
        born = '<span class="author-born-date">May</span><span class="author-born-location">in X</span>'
        died = '<span class="author-death-date">z'
        yield f"http://q.test/author/{page_no}", _random_markup(
            draw, [born], [bio, ""], ["", died]
        )


def _make_articles():
    bodies = [
        None,
        "",
        "<p>no body",
        "<body><p>one<p>two <b>bold<br></body><body><a>bare</a><a href=late></a></body>",
        '<body><article></article><article><h1>Second</h1></article><div class="bad ad"> Buy&nbsp;</div>',
        "<BODY><nav><nav><li><li><a href=/a/> A </a></li><a href=b>B</a></li><a>C</a></nav></nav><style>a{}</style>",
    ]
    return [(page_id, None, body) for page_id, body in enumerate(bodies)]


def _responses(draw):
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        '[{"apps": []}]',
        "{}",
        "<html>",
        '{"apps": [',
        "{'apps': []}",
    ]
    bodies += [
        '{"apps": []} x',
        '{"apps": []}]',
        '{"apps": []}, 1',
        '{"apps": []}{}',
        '{"apps": [NaN]}',
        '"apps"',
    ]
    bodies += [
        '{"Apps": []}',
        '{"a": {"apps": []}}',
        '{"apps": null}',
        '{"apps": "[{}]"}',
        '{"apps": {"title": "x"}}',
    ]
    bodies += [
        '{"apps": [{"title": "old"}], "apps": [{"title": 1, "title": "new", "o": {"k": 1, "k": 2}}]}'
    ]
    bodies += [
        ' {"\\u0061pps": [3, null, [], {}, {"title": "Pl\\u0061in", "": 1e2, "n": 12345678901.50}]}\n'
    ]
    extreme_numbers = (
        f'"big": 1e400, "tiny": -1E-400,\n"long": [{"9" * 43}, 0.{"9" * 43}]'
    )
    bodies += ['{"apps": [7, {"title": "exact", ' + extreme_numbers + "}]}"]
    values = [
        *TEXTS,
        "12",
        12,
        -0.25,
        True,
        False,
        None,
        [],
        [1, [2]],
        {},
        {"a": None, "A": {"b": 1}},
    ]
    for _ in range(25):
        keys = ["title", "title", "Title", "a.b", "a b", "é`", "pos"]
        records = [
            {key: draw.choice(values) for key in draw.sample(keys, 3)}
            for _ in range(draw.randrange(5))
        ]
        bodies.append(json.dumps({"apps": records}, ensure_ascii=draw.random() < 0.5))
    return [
        (response_id, draw.choice([None, "", "tea"]), at(draw.randrange(6)), body)
        for response_id, body in enumerate(bodies)
    ]


def _make_listing(draw, listing_id):
    run_id = draw.choice([1, 2, 3, 5, 9])
    return (
        listing_id,
        run_id,
        draw.choice(["a.test", "a.test", "A.test", "ｚ.test", "🦉.test"]),
        at(run_id * 700 + draw.choice([0, 0, 1, 2000])),
        draw.choice([None, *TEXTS]),
        draw.choice(PRICES),
        draw.choice([None, -1, 0, 0, 1, 2, 3, 4, 5, 9]),
        draw.choice([None, -1, 0, 0, 3, 2**40]),
        draw.choice([None, "Sea", "Sea", "Sea", "Sea", *TEXTS]),
        draw.choice([None, "", "hot", "hot", "hot", *"bcdefghijk"]),
    )


def _make_degenerate_listings():
    """Build listings for shops with undefined statistics: constant prices, constant ratings, one row or no prices."""
    shops = {
        "same-price": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "unrated": [(1.0, 0), (2.0, 0)],
        "one": [(3.0, 3)],
    }
    rows = [
        (shop, *book)
        for shop, books in (shops | {"unpriced": [(None, 7), (NAN, 7)]}).items()
        for book in books
    ]
    return [
        (900 + n, 4, shop, at(1), "t", price, rating, 1, shop, shop)
        for n, (shop, price, rating) in enumerate(rows)
    ]


def _make_posting(draw, posting_id):
    descriptions = [
        "Part-time or FULL-TIME",
        "part-time contract",
        "Subcontractor, pythonic",
        "full time",
        "thon",
    ]
    urls = ["https://j.test/a b", "ftp://h", "a+b.c-d://h"]
    urls += ["//j.test/x", "mailto:a@j.test", "http:///x", "1a://h", " x://h"]
    return (
        posting_id,
        draw.choice([1, 2, 3, 8]),
        draw.choice(["a.test", "b.test", "B.test"]),
        at(draw.randrange(20)),
        draw.choice(
            [None, "", "Python Cook", f" PYTHON COOK{NBSP}", "Py", "ÉLÈVE", "élève"]
        ),
        draw.choice([None, "", " ", "Kin", "kin\t", "Py"]),
        draw.choice(
            [None, "", "Unknown", "NewHaven", "REMOTE", "Not remote", "x\nremote"]
        ),
        draw.choice(
            [
                None,
                "",
                "2026-14-37",
                "12026-03-045 or 2026-01-01",
                "3/2/2026",
                "٢٠٢٦-٠٣-٠٢",
            ]
        ),
        draw.choice([None, "", *urls]),
        draw.choice([None, *descriptions, *descriptions, *TEXTS]),
    )


def _make_quote(draw, quote_id):
    if quote_id < 12:
        # Form a path disconnected from the rest of the graph: consecutive quotes alternately share an author or a tag.
        return (
            quote_id,
            1,
            "q.test",
            at(0),
            f"link {quote_id}",
            f"Path {quote_id // 2}",
            None,
            [f"via {(quote_id + 1) // 2}"],
        )
    if quote_id == 12:
        return quote_id, 1, "q.test", at(0), "Alone", "Alone", None, ["Alone"]
    author_id = draw.randrange(16)
    tags = [
        None,
        "",
        "Author 1",
        "Saying 3",
        "🦉",
        "ｚ",
        *(f"t{author_id % 3}{suffix}" for suffix in "aabbccddeef"),
    ]
    return (
        quote_id,
        1,
        "q.test",
        at(draw.randrange(30)),
        draw.choice(
            [None, "a\x0bb", "Author 2", *TEXTS, *(f"Saying {n}" for n in range(90))]
        ),
        draw.choice([None, "", "author 1", *[f"Author {author_id}"] * 12]),
        draw.choice([None, "", "", f"u/{author_id % 5}", f"u/{author_id}"]),
        draw.choice([None, [], *[draw.choices(tags, k=draw.randrange(1, 4))] * 6]),
    )
