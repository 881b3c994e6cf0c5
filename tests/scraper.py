"""Sequential reference scraper over the stored tables, used to verify the Spark jobs.

It shares no code with the library: it builds a tree with the standard library's HTML parser, resolves links with
``urljoin``, and processes pages one at a time. Each public method returns the expected rows for the query of the
same name.
"""

import json
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from tests.support import load

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
FETCH_LOG_TABLES = {
    "books": "shop_pages",
    "jobs": "board_pages",
    "quotes": "quote_pages",
}
BLANK_AUTHOR = ("", "", "", "")


class Node:
    def __init__(self, tag, attrs=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attrs = {name: value or "" for name, value in attrs}
        self.classes = self.attrs.get("class", "").split()

    def __bool__(self):
        return self.tag is not None

    def all(self, tag, css_class=None, test=None):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if (
                    child.tag == tag
                    and css_class in (None, *child.classes)
                    and (test is None or test(child))
                ):
                    matches.append(child)
                matches += child.all(tag, css_class, test)
        return matches

    def first(self, tag, css_class=None, test=None):
        return next(iter(self.all(tag, css_class, test)), MISSING_NODE)

    def is_under(self, *ancestors):
        """Return whether this node has the given (tag, CSS class) ancestors, listed innermost first."""
        node, remaining = self.parent, list(ancestors)
        while node and remaining:
            if node.tag == remaining[0][0] and remaining[0][1] in (None, *node.classes):
                remaining.pop(0)
            node = node.parent
        return not remaining

    @property
    def text(self):
        return (
            "".join(
                child if isinstance(child, str) else child.text
                for child in self.children
            )
            if self
            else None
        )

    @property
    def stripped(self):
        return self.text.strip() if self else None


MISSING_NODE = Node(None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("document")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


@cache
def parse(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def resolve_link(base, node, attribute="href"):
    return urljoin(base, node.attrs[attribute]) if attribute in node.attrs else None


def parse_price(node):
    amount = (node.text or "").replace("£", "").replace("Â", "").strip()
    return (
        float(amount)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", amount, re.ASCII)
        else None
    )


def parse_rating(node):
    if len(node.classes) < 2:
        return None
    return next(
        (
            n
            for n, word in enumerate("One Two Three Four Five".split(), 1)
            if word == node.classes[1]
        ),
        0,
    )


def find_stock_node(scope):
    return scope.first("p", test=lambda p: p.classes == ["instock", "availability"])


def parse_stock(node, runs=None):
    if not node:
        return None
    quantity = int("".join(re.findall("[0-9]+", node.text)[:runs]) or 0)
    return quantity if quantity < 2**63 else None


def is_absolute_url(url):
    return bool(urlsplit(url).scheme and urlsplit(url).netloc)


def cards_on(page):
    for pos, card in enumerate(parse(page["html"]).all("article", "product_pod"), 1):
        anchor = card.first("h3").first("a")
        price = parse_price(card.first("p", "price_color"))
        stock = parse_stock(find_stock_node(card))
        yield pos, anchor.attrs.get("title"), price, parse_rating(
            card.first("p")
        ), stock, resolve_link(page["url"], anchor)


def extract_listing_nodes(page):
    tree = parse(page["html"])
    return tree.all("h3"), tree.all("p", "price_color"), tree.all("p", "star-rating")


def extract_books_by_position(page):
    headings, prices, ratings = extract_listing_nodes(page)
    padding = [MISSING_NODE] * len(headings)
    for pos, (heading, price, rating) in enumerate(
        zip(headings, prices + padding, ratings + padding), 1
    ):
        title = heading.first("a").attrs.get("title")
        yield pos, title and title.strip(), resolve_link(
            page["url"], heading.first("a")
        ), parse_price(price), parse_rating(rating)


def extract_book_details(page):
    tree = parse(page["html"])
    breadcrumb_node = tree.first("ul", "breadcrumb")
    breadcrumbs = [item.stripped for item in breadcrumb_node.all("li")] + [
        "" if breadcrumb_node else None
    ] * 4
    summary = tree.first(
        "meta", test=lambda meta: meta.attrs.get("name") == "description"
    ).attrs.get("content", "")
    gallery = tree.first("div", test=lambda div: div.classes == ["item", "active"])
    cover_url = (
        (resolve_link(page["url"], gallery.first("img"), "src") or "")
        if gallery
        else None
    )
    return (
        breadcrumbs[2],
        breadcrumbs[3],
        summary.strip(),
        parse_stock(find_stock_node(tree), runs=1),
        cover_url,
    )


def jobs_on(page):
    for pos, card in enumerate(parse(page["html"]).all("div", "card-content"), 1):
        nodes = (
            card.first("h2", "title"),
            card.first("h3", "company"),
            card.first("p", "location"),
            card.first("time"),
        )
        apply_url = resolve_link(
            page["url"], card.first("a", test=lambda a: a.text == "Apply")
        )
        values = (
            *(node.stripped for node in nodes),
            apply_url,
            card.first("p", "description").stripped,
        )
        yield pos, *(value or "" for value in values)


def quotes_on(page):
    for pos, block in enumerate(parse(page["html"]).all("div", "quote"), 1):
        name = block.first("small", "author").stripped
        url = resolve_link(page["url"], block.first("a"))
        tags = [tag.stripped for tag in block.all("a", "tag")]
        yield pos, block.first("span", "text").stripped, name or "", url or "", tags


def extract_author(page):
    if page is None or page["status"] != 200:
        return BLANK_AUTHOR
    tree = parse(page["html"])
    spans = (
        tree.first("span", f"author-{name}")
        for name in ("born-date", "born-location", "death-date")
    )
    return tuple(
        node.stripped or ""
        for node in (tree.first("div", "author-description"), *spans)
    )


def extract_next_url(page, from_root=False, base=None):
    base = base or (urljoin(page["url"], "/") if from_root else page["url"])
    return resolve_link(base, parse(page["html"]).first("li", "next").first("a"))


def build_quote_graph(quotes):
    """Build node types and edge relations from (author, text, tags) tuples. Later entries overwrite earlier ones."""
    node_types, relations = {}, {}
    for author, text, tags in quotes:
        if text is not None:
            tags = [tag for tag in tags or [] if tag is not None]
            node_types.update(
                [
                    (author or "", "author"),
                    (text, "quote"),
                    *((tag, "tag") for tag in tags),
                ]
            )
            relations.update(
                [
                    ((author or "", text), "wrote"),
                    *(((text, tag), "has_tag") for tag in tags),
                ]
            )
    return node_types, relations


def json_type(value):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


class Scraper:
    def __init__(self, data_dir, base_url=None):
        self.data_dir, self.base_url = data_dir, base_url
        self.fetches = {
            kind: self._distinct(table, "fetch_id", "fetched_at")
            for kind, table in FETCH_LOG_TABLES.items()
        }
        self.sites = defaultdict(
            dict,
            {kind: {f["url"]: f for f in log} for kind, log in self.fetches.items()},
        )
        self.starts = sorted(
            tuple(start.values()) for start in load(data_dir, "crawl_starts")
        )

    def _distinct(self, table, key_col, time_col):
        return sorted(
            {row[key_col]: row for row in load(self.data_dir, table)}.values(),
            key=lambda r: (r[time_col], r[key_col]),
        )

    def _good(self, kind):
        return [page for page in self.sites[kind].values() if page["status"] == 200]

    def _good_fetches(self, kind):
        return [fetch for fetch in self.fetches[kind] if fetch["status"] == 200]

    def _walk(self, kind, url, any_status=False, from_root=False, base=None):
        visited = {}
        while (
            url in self.sites[kind]
            and url not in visited
            and (any_status or self.sites[kind][url]["status"] == 200)
        ):
            visited[url] = self.sites[kind][url]
            url = extract_next_url(visited[url], from_root, base)
        return list(visited.values()), url

    def _crawl(self, kind, extract_records, any_status=False):
        for start_id, start_kind, url in self.starts:
            if start_kind == kind:
                for page_no, page in enumerate(
                    self._walk(kind, url, any_status, base=self.base_url)[0], 1
                ):
                    page = {**page, "url": self.base_url or page["url"]}
                    yield from (
                        (start_id, page_no, *record) for record in extract_records(page)
                    )

    def _start_pages(self):
        shop_pages = self.sites["books"]
        return [
            (start_id, shop_pages[url])
            for start_id, kind, url in self.starts
            if kind == "books" and url in shop_pages
        ]

    def page_links(self):
        for kind in FETCH_LOG_TABLES:
            for page in self._good(kind):
                for pos, anchor in enumerate(
                    parse(page["html"]).all("a", test=lambda a: "href" in a.attrs), 1
                ):
                    url = resolve_link(page["url"], anchor)
                    root_based_url = resolve_link(urljoin(page["url"], "/"), anchor)
                    yield kind, page["url"], pos, anchor.attrs[
                        "href"
                    ], url, root_based_url, is_absolute_url(url)

    def next_links(self):
        return [
            (kind, page["url"], extract_next_url(page))
            for kind in FETCH_LOG_TABLES
            for page in self._good(kind)
        ]

    def pagination_chains(self):
        for start_id, kind, url in self.starts:
            for page_no, page in enumerate(self._walk(kind, url)[0], 1):
                yield start_id, page_no, kind, page["url"], page["fetch_id"]

    def chain_endings(self, from_root=False):
        for start_id, kind, url in self.starts:
            pages, stop_url = self._walk(kind, url, from_root=from_root)
            status = self.sites[kind].get(stop_url, {}).get("status")
            if stop_url not in self.sites[kind]:
                stop_reason = "complete" if stop_url is None else "missing"
            else:
                stop_reason = "cycle" if status == 200 else "failed"
            last_url = pages[-1]["url"] if pages else None
            yield start_id, kind, len(pages), last_url, stop_reason, stop_url, (
                status if stop_reason == "failed" else None
            )

    def root_based_chain_endings(self):
        return self.chain_endings(from_root=True)

    def base_url_crawl(self):
        extractors = {
            "books": (cards_on, 1, 5),
            "jobs": (jobs_on, 1, 5),
            "quotes": (quotes_on, 2, 3),
        }
        for start_id, kind, url in self.starts:
            base = self.base_url or url
            for page_no, page in enumerate(
                self._walk(kind, url, kind == "quotes", base=base)[0], 1
            ):
                extract_records, label_idx, url_idx = extractors[kind]
                for record, baseline in zip(
                    extract_records({**page, "url": base}), extract_records(page)
                ):
                    link_fields = (
                        record[label_idx],
                        record[url_idx] or None,
                        record[url_idx] != baseline[url_idx],
                    )
                    yield start_id, page_no, record[0], kind, page["url"], *link_fields

    def crawl_strict_check(self):
        def validate_records(pages, extract_records, required_fields):
            records = [
                (page["url"], record)
                for page in pages
                for record in extract_records(page)
            ]
            missing_fields = [
                (
                    [
                        name
                        for name, idx in required_fields.items()
                        if record[idx] is None
                    ],
                    url,
                    record[0],
                )
                for url, record in records
            ]
            errors = [
                (names[0], url, pos) for names, url, pos in missing_fields if names
            ]
            return (
                len(records),
                len(errors),
                not errors,
                *(errors[0] if errors else [None] * 3),
            )

        category_links = list(self.category_links())
        for start_id, kind, url in self.starts:
            if kind == "quotes":
                yield "quote_corpus", start_id, *validate_records(
                    self._walk(kind, url, True)[0], quotes_on, {"text": 1}
                )
            if kind != "books":
                continue
            required_fields = {
                "title": 1,
                "detail_url": 5,
                "price": 2,
                "rating": 3,
                "stock": 4,
            }
            yield "market_report", start_id, *validate_records(
                self._walk(kind, url)[0], cards_on, required_fields
            )
            status = self.sites[kind].get(url, {}).get("status")
            if status is None or 400 <= status <= 599:
                yield "category_report", start_id, 0, 0, False, "status", url, None
            else:
                pages = [
                    page
                    for link_start_id, _, first_url, _ in category_links
                    if link_start_id == start_id
                    for page in self._walk(kind, first_url)[0]
                ]
                yield "category_report", start_id, *validate_records(
                    pages, cards_on, {"title": 1, "price": 2, "rating": 3}
                )

    def selector_extraction(self):
        for page in load(self.data_dir, "pages"):
            for pos, body in enumerate(parse(page["html"]).all("body"), 1):
                heading = body.first("article").first("h1").stripped
                advert = body.first("div", "ad").stripped
                menu = [
                    a.stripped
                    for a in body.all("a")
                    if a.is_under(("li", None), ("nav", None))
                ]
                href = body.first("a").attrs.get("href")
                yield page["page_id"], pos, heading, advert, href, menu, body.first(
                    "p"
                ).stripped

    def product_cards(self):
        return [
            (page["url"], *card)
            for page in self._good("books")
            for card in cards_on(page)
        ]

    def book_titles(self):
        return [book[:4] for book in self.listing_books_by_position()]

    def book_prices(self):
        for page in self._good("books"):
            yield from (
                (page["url"], pos, parse_price(node))
                for pos, node in enumerate(extract_listing_nodes(page)[1], 1)
            )

    def book_ratings(self):
        for page in self._good("books"):
            yield from (
                (page["url"], pos, parse_rating(node))
                for pos, node in enumerate(extract_listing_nodes(page)[2], 1)
            )

    def listing_books_by_position(self):
        return [
            (page["url"], *book)
            for page in self._good("books")
            for book in extract_books_by_position(page)
        ]

    def misaligned_listings(self):
        node_counts = [
            (page["url"], *map(len, extract_listing_nodes(page)))
            for page in self._good("books")
        ]
        return [row for row in node_counts if row[1] and len(set(row[1:])) > 1]

    def book_details(self):
        return [
            (page["url"], *extract_book_details(page))
            for page in self._good("books")
            if page["url"].endswith("/index.html")
        ]

    def category_links(self):
        for start_id, page in self._start_pages():
            if page["status"] is not None and not 400 <= page["status"] <= 599:
                anchors = parse(page["html"]).all("a", test=lambda a: "href" in a.attrs)
                menu_anchors = [
                    a
                    for a in anchors
                    if a.is_under(("li", None), ("ul", None), ("ul", "nav-list"))
                ]
                menu = {
                    anchor.stripped: resolve_link(page["url"], anchor)
                    for anchor in menu_anchors
                }
                yield from (
                    (start_id, name, url, pos)
                    for pos, (name, url) in enumerate(menu.items(), 1)
                )

    def card_validation(self):
        for page in self._good("books"):
            for node, (pos, *values) in zip(
                parse(page["html"]).all("article", "product_pod"), cards_on(page)
            ):
                raw_texts = {
                    "price": node.first("p", "price_color").stripped,
                    "stock": find_stock_node(node).stripped,
                }
                for field, value in zip(
                    ("title", "price", "rating", "stock", "detail_url"), values
                ):
                    if value is None:
                        raw_text = raw_texts.get(field)
                        yield page["url"], pos, field, (
                            "missing" if raw_text is None else "unreadable"
                        ), raw_text

    def detail_fetch_frontier(self):
        attempts = Counter(fetch["url"] for fetch in self.fetches["books"])
        for url, card_count in Counter(
            card[-1] for card in self.product_cards() if card[-1] is not None
        ).items():
            page = self.sites["books"].get(url, {})
            if page.get("status") != 200:
                yield url, card_count, attempts[url], page.get("status"), page.get(
                    "fetched_at"
                )

    def book_catalogue(self):
        for start_id, page in self._start_pages():
            for book in extract_books_by_position(page):
                detail_page = self.sites["books"].get(book[2])
                has_body = detail_page is not None and detail_page["html"] is not None
                yield start_id, *book, *(
                    extract_book_details(detail_page) if has_body else [None] * 5
                )

    def full_catalogue(self):
        details = {url: fields for url, *fields in self.book_details()}
        books = {}
        for _, _, _, *card, url in self._crawl("books", cards_on):
            books.setdefault(url, card)
        books.pop(None, None)
        for url, card in books.items():
            category, _, summary, stock, cover_url = details.get(url, [None] * 5)
            yield url, *card, url in details, category or None, (
                card[3] if stock is None else stock
            ), summary, cover_url

    def catalogue_market_report(self):
        books_by_category = defaultdict(list)
        for _, _, price, _, _, _, category, stock, _, _ in self.full_catalogue():
            books_by_category[category].append((price, stock))
        books_by_category.pop(None, None)
        for category, books in books_by_category.items():
            prices = [price for price, _ in books if price is not None]
            price_stats = [
                agg(prices) if prices else None
                for agg in (min, max, statistics.fmean, statistics.median)
            ]
            counts = sum(stock == 0 for _, stock in books), sum(
                price > 50 for price in prices
            )
            yield category, len(books), len(prices), *price_stats, *counts

    def category_books(self):
        for start_id, name, url, _ in self.category_links():
            for page_no, page in enumerate(self._walk("books", url)[0], 1):
                yield from (
                    (start_id, name, page_no, *card[:4]) for card in cards_on(page)
                )

    def catalogue_reconciliation(self):
        books = defaultdict(lambda: ([], []))
        detail_categories = {url: name for url, name, *_ in self.book_details()}
        for start_id, _, _, _, price, _, _, url in self._crawl("books", cards_on):
            books[start_id, url][0].append((price, None))
        for start_id, name, first_url, _ in self.category_links():
            for page in self._walk("books", first_url)[0]:
                for _, _, price, _, _, url in cards_on(page):
                    books[start_id, url][1].append((price, name))
        for (start_id, url), (listing_cards, category_cards) in books.items():
            if url is not None:
                detail_category = detail_categories.get(url) or None
                padding = [(None, None)]
                prices_differ = (
                    len({price for price, _ in listing_cards + category_cards} - {None})
                    > 1
                )
                category_mismatch = bool(
                    category_cards and detail_category
                ) and detail_category not in [name for _, name in category_cards]
                first_values = (listing_cards + padding)[0][0], *(
                    category_cards + padding
                )[0]
                yield start_id, url, len(listing_cards), len(
                    category_cards
                ), *first_values, detail_category, prices_differ, category_mismatch

    def category_report(self):
        books_by_category = defaultdict(list)
        rankings = defaultdict(list)
        for start_id, name, *_, price, rating in self.category_books():
            books_by_category[start_id, name].append((price, rating))
        for (start_id, name), books in books_by_category.items():
            prices = [price for price, _ in books if price is not None]
            weighted_prices = [
                price
                for price, rating in books
                if price is not None
                for _ in range(rating or 0)
            ]
            price_stats = (
                (statistics.fmean(prices), min(prices), max(prices))
                if prices
                else (None, None, None)
            )
            rankings[start_id].append(
                (
                    name,
                    len(prices),
                    *price_stats,
                    statistics.fmean(weighted_prices or [0.0]),
                )
            )
        for start_id, ranking in rankings.items():
            ranking.sort(
                key=lambda row: (row[2] is None, -round(row[2] or 0, 6), row[0])
            )
            yield from ((start_id, *row, rank) for rank, row in enumerate(ranking, 1))

    def market_report(self):
        books = [book[4:7] for book in self._crawl("books", cards_on)]
        prices = [price for price, _, _ in books if price is not None]
        pairs = [
            (price, rating) for price, rating, _ in books if None not in (price, rating)
        ]
        has_variance = pairs and all(len(set(column)) > 1 for column in zip(*pairs))
        yield "books", 0, float(len(books))
        yield "out_of_stock", 0, float(sum(stock == 0 for _, _, stock in books))
        yield "alerts", 0, float(sum(price > 50 for price in prices))
        yield "correlation", 0, (
            statistics.correlation(*zip(*pairs)) if has_variance else None
        )
        for rating, count in Counter(
            rating for _, rating, _ in books if rating is not None
        ).items():
            yield "rating_count", rating, float(count)
        for rating in {rating for _, rating in pairs}:
            yield "mean_price", rating, statistics.fmean(
                price for price, stars in pairs if stars == rating
            )
        if prices:
            margin = 0.5 if min(prices) == max(prices) else 0
            low = min(prices) - margin
            high = max(prices) + margin
            bins = Counter(
                min(20, 1 + int(20 * (price - low) / (high - low))) for price in prices
            )
            yield from (
                ("histogram", bin_no, float(bins[bin_no])) for bin_no in range(1, 21)
            )

    def job_cards(self):
        return [
            (page["url"], *job) for page in self._good("jobs") for job in jobs_on(page)
        ]

    def resumable_card_backfill(self):
        for fetch in self._good_fetches("jobs"):
            yield from (
                (fetch["fetch_id"], pos, fetch["fetched_at"].date(), *job)
                for pos, *job in jobs_on(fetch)
            )

    def job_report(self):
        jobs = {}
        for _, _, _, title, company, location, posted, url, text in self._crawl(
            "jobs", jobs_on
        ):
            if "python" in f"{title} {text}".lower():
                dates = re.findall(r"\d{4}-\d\d-\d\d", posted, re.ASCII) + [None]
                job_types = [
                    name
                    for name in ("Full-Time", "Part-Time", "Contract")
                    if name.lower() in text.lower()
                ]
                cleaned = (
                    dates[0],
                    url if is_absolute_url(url) else None,
                    text,
                    (*job_types, "Unknown")[0],
                )
                jobs.setdefault((title, company, location), cleaned)
        return [(*key, *fields) for key, fields in jobs.items()]

    def quote_blocks(self):
        return [
            (url, *quote)
            for url, page in self.sites["quotes"].items()
            for quote in quotes_on(page)
        ]

    def author_profiles(self):
        return [
            (url, *extract_author(page))
            for url, page in self.sites["quotes"].items()
            if "/author/" in url
        ]

    def quote_corpus(self):
        authors_by_name = {}
        for quote in self._crawl("quotes", quotes_on, any_status=True):
            name, url = quote[4:6]
            if url:
                authors_by_name.setdefault(
                    name, extract_author(self.sites["quotes"].get(url))
                )
            yield *quote, authors_by_name.get(name)

    def quote_graph(self):
        node_types, relations = build_quote_graph(
            (name, text, tags) for *_, text, name, _, tags, _ in self.quote_corpus()
        )
        return [
            (src, dst, relation, node_types[src], node_types[dst])
            for (src, dst), relation in relations.items()
        ]

    def author_cache_merge(self):
        cached = {
            row["author_url"]: tuple(row.values())
            for row in load(self.data_dir, "author_cache")
        }
        for *_, url, _ in self.quote_blocks():
            page = self.sites["quotes"].get(url)
            if url and page and page["status"] is not None:
                cached.setdefault(url, (url, page["fetched_at"], extract_author(page)))
        return cached.values()

    def stream_live_catalogue(self):
        cards_by_url = defaultdict(list)
        for page in sorted(
            self._good("books"),
            key=lambda page: (page["fetched_at"], page["fetch_id"]),
            reverse=True,
        ):
            for _, *card, url in cards_on(page):
                cards_by_url[url].append((page["url"], *card))
        for url in cards_by_url.keys() - {None}:
            (*card, card_stock), page = cards_by_url[url][0], self.sites["books"].get(
                url, {}
            )
            category, _, _, stock, _ = (
                extract_book_details(page) if page.get("status") == 200 else [None] * 5
            )
            details = category or None, card_stock if stock is None else stock
            yield url, len(cards_by_url[url]), *card, *details, page.get(
                "status"
            ), page.get("fetched_at")

    def stream_pagination_chains(self):
        return self.pagination_chains()

    def stream_product_cards(self):
        for fetch in self._good_fetches("books"):
            for pos, *card in cards_on(fetch):
                yield fetch["fetch_id"], pos, fetch["url"], fetch["fetched_at"], *card

    def stream_card_detail_join(self):
        fetches_by_url = defaultdict(list)
        for fetch in self._good_fetches("books"):
            fetches_by_url[fetch["url"]].append(fetch)
        for (
            fetch_id,
            pos,
            _,
            seen_at,
            title,
            price,
            _,
            _,
            url,
        ) in self.stream_product_cards():
            for fetch in fetches_by_url[url]:
                if seen_at <= fetch["fetched_at"] <= seen_at + timedelta(hours=1):
                    category, _, _, stock, _ = extract_book_details(fetch)
                    yield fetch_id, pos, fetch[
                        "fetch_id"
                    ], url, title, price, category, stock

    def _responses(self):
        """Yield (response, rejection reason or None, list of (position, record)) for each API response."""
        for response in self._distinct("api_responses", "response_id", "received_at"):
            try:
                document = json.loads(
                    response["body"] or "", parse_constant=int, parse_float=Decimal
                )
            except ValueError:
                yield response, "invalid_json" if response["body"] else "empty", []
                continue
            if not isinstance(document, dict) or "apps" not in document:
                yield response, (
                    "missing_key" if isinstance(document, dict) else "not_object"
                ), []
                continue
            elements = document["apps"] if isinstance(document["apps"], list) else []
            yield response, None, [
                (pos, item)
                for pos, item in enumerate(elements, 1)
                if isinstance(item, dict)
            ]

    def _records(self):
        return [
            (response, *record)
            for response, _, records in self._responses()
            for record in records
        ]

    def api_rejects(self):
        return [
            (r["response_id"], r["search_term"], reason, r["body"])
            for r, reason, _ in self._responses()
            if reason
        ]

    def api_records(self):
        for response, pos, record in self._records():
            for field, value in record.items():
                value_type = json_type(value)
                text = {"string": value, "boolean": str(value).lower()}.get(value_type)
                number = float(value) if value_type == "number" else None
                item_count = len(value) if value_type in ("array", "object") else None
                yield response[
                    "response_id"
                ], pos, field, value_type, text, number, item_count

    def api_field_profile(self):
        records = self._records()
        times_by_field_type = defaultdict(list)
        for response, _, record in records:
            for field, value in record.items():
                times_by_field_type[field, json_type(value)].append(
                    response["received_at"]
                )
        return [
            (*key, len(times), len(times) / len(records), min(times), max(times))
            for key, times in times_by_field_type.items()
        ]

    def api_ingest(self):
        """Return the first record for each title, serialised with ``canonical``."""
        first_by_title = {}
        for response, pos, record in self._records():
            title = record["title"] if isinstance(record.get("title"), str) else None
            first_by_title.setdefault(
                title,
                (response["response_id"], pos, title, len(record), canonical(record)),
            )
        return first_by_title.values()

    def search_rank_report(self):
        searches_by_term = defaultdict(list)
        for response, reason, records in self._responses():
            if response["search_term"] is not None and not reason:
                if isinstance(json.loads(response["body"])["apps"], list):
                    title_ranks = [
                        (item["title"], pos)
                        for pos, item in records
                        if isinstance(item.get("title"), str)
                    ]
                    searches_by_term[response["search_term"]].append(
                        dict(reversed(title_ranks))
                    )
        for term, searches in searches_by_term.items():
            for title in set().union(*searches):
                ranks = [search[title] for search in searches if title in search]
                previous_rank, latest_rank = (
                    search.get(title) for search in [{}, *searches][-2:]
                )
                if previous_rank and latest_rank:
                    movement = (
                        "same"
                        if latest_rank == previous_rank
                        else "up" if latest_rank < previous_rank else "down"
                    )
                else:
                    movement = (
                        "entered"
                        if latest_rank
                        else "dropped" if previous_rank else "absent"
                    )
                rank_stats = (
                    len(ranks),
                    len(ranks) / len(searches),
                    min(ranks),
                    statistics.fmean(ranks),
                )
                yield term, title, *rank_stats, latest_rank, previous_rank, movement

    def stream_api_ingest(self):
        for response, reason, records in self._responses():
            yield response["response_id"], "rejected" if reason else "accepted", len(
                records
            )


def canonical(value):
    """Serialise a JSON value so equal values give the same string. Numbers parsed as ``Decimal`` compare exactly."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        str(value.as_integer_ratio())
        if json_type(value) == "number"
        else json.dumps(value)
    )
