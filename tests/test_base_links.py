"""Tests for link chains resolved against each start's base URL, compared with a sequential reference crawler."""

import random
from contextlib import nullcontext
from unittest import mock
from urllib.parse import urljoin

import pytest

from crawlframe.operators import base_links
from crawlframe.operators.base_links import STATES_PER_PAGE, follow_chains_from_bases
from tests.support import as_if_large, assert_same_rows


def reference_crawl(links, start_urls):
    for base in start_urls:
        url, visited = base, {}
        while url in links and url not in visited:
            visited[url] = len(visited) + 1
            url = None if links[url] is None else urljoin(base, links[url])
        yield from ((base, url, page_no) for url, page_no in visited.items())


def check_chains_and_count_links(spark, links, start_urls):
    """Assert that the chains match the reference crawl, and return the link count of each `walk_chains` call."""
    pages_df = spark.createDataFrame(
        list(links.items()), "url string, next_href string"
    ).coalesce(2)
    starts_df = spark.createDataFrame(
        [(url, url) for url in start_urls], "base string, url string"
    ).coalesce(2)
    link_counts = []
    walk_chains = base_links.walk_chains

    def walk_chains_spy(frontier, state_links):
        link_counts.append(state_links.count())
        return walk_chains(frontier, state_links)

    with mock.patch.object(base_links, "walk_chains", walk_chains_spy):
        chains_df = follow_chains_from_bases(pages_df, starts_df)
    assert_same_rows(
        chains_df.select("base", "url", "page_no"), reference_crawl(links, start_urls)
    )
    return link_counts


def build_link_chain(base, hrefs):
    return dict(zip([base, *(urljoin(base, href) for href in hrefs)], [*hrefs, None]))


def make_alternating_hrefs(page_ids):
    return [
        f"p/{page_id}" if i % 2 else f"?page={page_id}"
        for i, page_id in enumerate(page_ids)
    ]


def test_long_chains_with_repeatedly_mispredicted_links_need_few_traversals(spark):
    numbered_base = "https://a.test/shop/list"
    cursor_base = "https://b.test/shop/list"
    cursors = random.Random(1).sample(range(10**9), 999)
    links = build_link_chain(
        numbered_base, make_alternating_hrefs(range(2, 1001))
    ) | build_link_chain(cursor_base, make_alternating_hrefs(cursors))
    assert (
        len(check_chains_and_count_links(spark, links, [numbered_base, cursor_base]))
        <= 4
    )


def test_bases_in_one_directory_are_not_cross_joined_with_its_pages(spark):
    start_urls = [f"https://market.test/all/shop{shop_id}" for shop_id in range(300)]
    links = {}
    for shop_id, base in enumerate(start_urls):
        links |= build_link_chain(
            base, make_alternating_hrefs(f"{shop_id}-{page}" for page in range(20))
        )
    link_counts = check_chains_and_count_links(spark, links, start_urls)
    assert len(link_counts) <= 4
    assert (
        max(link_counts)
        <= (1 + 2 * STATES_PER_PAGE) * len(links)
        < len(start_urls) * len(links) / 10
    )


@pytest.mark.parametrize("seed, is_large", [(1, False), (2, True)])
def test_random_sites_with_cycles_dead_links_and_shared_pages(spark, seed, is_large):
    rng = random.Random(seed)
    directories = [
        f"https://{host}.test/{path}"
        for host in "ab"
        for path in ("", "x/", "y/", "x/y/")
    ]
    urls = [
        f"{directory}{name}{query}"
        for directory in directories
        for name in "mn"
        for query in ("", "?p=1", "?p=2")
    ]
    hrefs = "m n?p=1 ?p=1 ?p=2 x/m y/n ../n ../y/m?p=2 /x/n //b.test/m https://a.test/x/y/n gone".split()
    links = {url: rng.choice([*hrefs, None]) for url in urls}
    # Small neighbourhoods force chains to switch between base-specific and shared states.
    with as_if_large(spark) if is_large else nullcontext(), mock.patch.object(
        base_links, "_GROWTH", 6
    ):
        check_chains_and_count_links(
            spark,
            links,
            [*rng.sample(urls, 8 if is_large else 40), "https://a.test/never"],
        )


def test_root_relative_links_need_one_traversal(spark):
    base = "https://a.test/shop/1"
    assert (
        len(
            check_chains_and_count_links(
                spark,
                build_link_chain(base, [f"/shop/{page}" for page in range(2, 200)]),
                [base],
            )
        )
        == 1
    )
