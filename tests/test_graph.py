"""Tests that compare graph algorithms with Python reference implementations and check exports with an XML parser."""

import itertools
import random
from collections import Counter, defaultdict
from unittest import mock
from xml.etree import ElementTree

import pytest

from crawlframe.operators.graph import (
    connected_components,
    shortest_path_lengths,
    pagerank,
    build_undirected_graph,
)
from crawlframe.plans import quotes
from crawlframe.sources import checkpoints
from tests.scraper import build_quote_graph
from tests.support import (
    assert_same_rows,
    at,
    read_part_bytes,
    read_json_rows,
    load,
    sql_rows,
    write_tables,
)


def load_sorted_quotes(data_dir):
    return sorted(
        load(data_dir, "quote_records"),
        key=lambda row: (row["scraped_at"], row["quote_id"]),
    )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src] |= {dst} - {src}
        adjacency[dst] |= {src} - {dst}
    return adjacency


def load_quote_adjacency(data_dir):
    return build_adjacency(
        build_quote_graph(
            (q["author_name"], q["text"], q["tags"])
            for q in load_sorted_quotes(data_dir)
        )[1]
    )


def compute_hop_distances(adjacency, source):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def components(adjacency):
    rows = {}
    for node in sorted(adjacency):
        if node not in rows:
            members = compute_hop_distances(adjacency, node)
            rows |= {member: (member, node, len(members)) for member in members}
    return rows.values()


def reference_pagerank(adjacency):
    """Compute PageRank by power iteration, with enough iterations to bring the error well below test tolerances."""
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(150 if scores else 0):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in scores if not adjacency[node])
        ) / len(scores)
        scores = {
            node: base_score
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    return scores


def make_undirected_graph(spark, edges):
    return build_undirected_graph(
        spark.createDataFrame(edges, "src string, dst string")
    )


def path(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


HUB_AND_TAIL = [("hub", f"leaf{n}") for n in range(300)] + [
    ("hub", "tail0"),
    ("alone", "alone"),
    *path("tail", 6),
]


def test_quote_graph_components_match_reference(spark, data_dir):
    assert_same_rows(
        quotes.graph_components(spark, data_dir),
        components(load_quote_adjacency(data_dir)),
    )


def test_connected_components_handles_long_paths(spark, distributed):
    edges = path("long", 3000) + path("short", 2) + HUB_AND_TAIL
    assert_same_rows(
        connected_components(make_undirected_graph(spark, edges)),
        components(build_adjacency(edges)),
    )


def test_hash_collisions_do_not_merge_nodes(spark, distributed):
    edges = [edge for prefix in "abcdefgh" for edge in path(prefix, 5)]
    graph = build_undirected_graph(
        spark.createDataFrame(edges, "src string, dst string"), hash_bits=4
    )
    assert_same_rows(connected_components(graph), components(build_adjacency(edges)))


def test_quote_graph_pagerank_matches_reference(spark, data_dir):
    scores = dict(quotes.graph_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(
        reference_pagerank(load_quote_adjacency(data_dir)), rel=1e-3, abs=0
    )
    assert sum(scores.values()) == pytest.approx(1 if scores else 0)


def test_pagerank_handles_hub_split_across_rows(spark, distributed):
    scores = dict(
        pagerank(
            make_undirected_graph(spark, HUB_AND_TAIL), neighbours_per_row=2
        ).collect()
    )
    assert scores == pytest.approx(
        reference_pagerank(build_adjacency(HUB_AND_TAIL)), rel=1e-3, abs=0
    )


def test_hops_from_top_author_match_bfs(spark, data_dir):
    authors = Counter(
        q["author_name"]
        for q in load_sorted_quotes(data_dir)
        if q["author_name"] and q["text"] is not None
    )
    adjacency = load_quote_adjacency(data_dir)
    expected = []
    for source, _ in authors.most_common(1):
        hops = compute_hop_distances(adjacency, source)
        expected = [(node, hops.get(node)) for node in adjacency]
    assert_same_rows(quotes.graph_hops_from_top_author(spark, data_dir), expected)


def test_shortest_paths_on_long_cycle_need_few_checkpoints(spark, distributed):
    edges = [*path("ring", 70), ("ring70", "ring0"), *HUB_AND_TAIL]
    adjacency = build_adjacency(edges)
    graph = make_undirected_graph(spark, edges)
    with mock.patch.object(
        checkpoints, "scratch_folder", wraps=checkpoints.scratch_folder
    ) as scratch_folder_spy:
        distances_df = shortest_path_lengths(
            graph, spark.createDataFrame([("ring0",)], "id string")
        )
    assert scratch_folder_spy.call_count < 10
    assert_same_rows(
        distances_df,
        [
            (node, compute_hop_distances(adjacency, "ring0").get(node))
            for node in adjacency
        ],
    )


def test_tag_communities_recover_planted_communities(spark, tmp_path, distributed):
    rng = random.Random(5)
    communities = [[f"{prefix}{n}" for n in range(12)] for prefix in "abcdef"]
    tag_lists = [rng.sample(rng.choice(communities), 3) for _ in range(600)]
    tag_lists += [
        [rng.choice(tags) for tags in rng.sample(communities, 2)] for _ in range(30)
    ] + [["lone"], None, [""]]
    rows = [
        (n, 1, "q.test", at(0), f"text {n}", "Ann", "", tags)
        for n, tags in enumerate(tag_lists)
    ]
    detected = defaultdict(set)
    for row in quotes.tag_communities(
        spark, write_tables(tmp_path, quote_records=rows)
    ).collect():
        detected[row.community].add(row.tag)
    assert sorted(map(sorted, detected.values())) == sorted(
        map(sorted, [*communities, ["lone"]])
    )


@pytest.mark.parametrize("tags", [["sea", "salt"], ["ink", "pen"], ["a", "b", "c"]])
def test_tags_of_single_quote_form_one_community(spark, tmp_path, tags):
    data_dir = write_tables(
        tmp_path, quote_records=[(1, 1, "q.test", at(0), "text", "Ann", "", tags)]
    )
    assert_same_rows(
        quotes.tag_communities(spark, data_dir),
        [(tag, min(tags), len(tags), 1) for tag in tags],
    )


def test_tag_communities_cover_all_tags_and_are_named_after_most_frequent_tag(
    spark, data_dir
):
    text_tags = {
        (q["text"], tag)
        for q in load_sorted_quotes(data_dir)
        for tag in q["tags"] or []
        if tag
    }
    counts = {tag: 0 for _, tag in text_tags} | Counter(
        tag for text, tag in text_tags if text is not None
    )
    rows = quotes.tag_communities(spark, data_dir).collect()
    assert sorted((row.tag, row.quotes) for row in rows) == sorted(counts.items())
    for row in rows:
        members = [other.tag for other in rows if other.community == row.community]
        assert (row.community, row.community_size) == (
            min(members, key=lambda tag: (-counts[tag], tag)),
            len(members),
        )


def test_tag_communities_have_high_modularity_and_ignore_row_order(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    membership = {
        row.tag: row.community
        for row in quotes.tag_communities(spark, data_dir).collect()
    }
    pairs = quotes.tag_cooccurrence(spark, data_dir).collect()
    total_weight = sum(pair.quotes for pair in pairs)
    weighted_degrees = Counter()
    for pair, endpoint in itertools.product(pairs, ("tag_a", "tag_b")):
        weighted_degrees[membership[pair[endpoint]]] += pair.quotes
    coverage = (
        sum(
            pair.quotes
            for pair in pairs
            if membership[pair.tag_a] == membership[pair.tag_b]
        )
        / total_weight
    )
    assert (
        coverage
        - sum(
            (degree / (2 * total_weight)) ** 2 for degree in weighted_degrees.values()
        )
        > 0.6
    )

    reversed_dir = write_tables(
        tmp_path,
        quote_records=[tuple(q.values()) for q in load_sorted_quotes(data_dir)[::-1]],
    )
    assert {
        row.tag: row.community
        for row in quotes.tag_communities(spark, reversed_dir).collect()
    } == membership


def test_graphml_parts_form_one_document(spark, data_dir, tmp_path, distributed):
    quotes.graphml_export(spark, data_dir, str(tmp_path))
    root = ElementTree.fromstring(read_part_bytes(tmp_path / "graphml"))
    assert root.tag == "{http://graphml.graphdrawing.org/xmlns}graphml"
    assert {key.get("id"): key.get("attr.name") for key in root.findall("{*}key")} == {
        "d0": "type",
        "d1": "relation",
    }
    graph = root.find("{*}graph[@edgedefault='directed']")
    nodes = [
        ("node", n.get("id"), "", n.findtext("{*}data[@key='d0']"))
        for n in graph.findall("{*}node")
    ]
    edges = [
        ("edge", e.get("source"), e.get("target"), e.findtext("{*}data[@key='d1']"))
        for e in graph.findall("{*}edge")
    ]
    assert_same_rows(nodes + edges, sql_rows(data_dir, "graphml_export"))
    invalid_ids = {
        q["quote_id"]
        for q in load_sorted_quotes(data_dir)
        if "\x0b" in (q["text"] or "")
    }
    assert {
        row["quote_id"] for row in read_json_rows(tmp_path / "graphml_set_aside")
    } == invalid_ids


def test_gexf_parts_form_one_document(spark, data_dir, tmp_path, distributed):
    exported_rows = quotes.gexf_export(spark, data_dir, str(tmp_path)).collect()
    root = ElementTree.fromstring(read_part_bytes(tmp_path / "gexf"))
    assert (root.tag, root.get("version")) == (
        "{http://www.gexf.net/1.2draft}gexf",
        "1.2",
    )
    graph = root.find("{*}graph[@defaultedgetype='directed'][@mode='static']")
    assert [child.tag.split("}")[1] for child in graph] == [
        "attributes",
        "attributes",
        "nodes",
        "edges",
    ]
    nodes = [
        (
            "node",
            n.get("id"),
            "",
            n.get("label"),
            n.find(".//*[@for='0']").get("value"),
            None,
        )
        for n in graph.find("{*}nodes")
    ]
    edges = [
        (
            "edge",
            e.get("source"),
            e.get("target"),
            None,
            e.find(".//*[@for='1']").get("value"),
            e.get("id"),
        )
        for e in graph.find("{*}edges")
    ]
    assert_same_rows(exported_rows, nodes + edges)
    assert_same_rows(
        [(*row[:3], row[4]) for row in nodes + edges],
        sql_rows(data_dir, "graphml_export"),
    )
    assert all(node[1] == node[3] for node in nodes)
    assert len({edge[5] for edge in edges} - {None}) == len(edges)
    assert_same_rows(quotes.gexf_export(spark, data_dir, str(tmp_path)), exported_rows)


@pytest.mark.parametrize("export", [quotes.graphml_export, quotes.gexf_export])
def test_export_round_trips_large_and_markup_like_strings(spark, tmp_path, export):
    text, tags = "é<word> " * 200_000, [
        "x label=",
        'y" value="',
        "z value=",
        "&amp;#10;",
        "</data>",
        "%s $1 \\",
    ]
    data_dir = write_tables(
        tmp_path, quote_records=[(1, 1, "q.test", at(0), text, "a target=", None, tags)]
    )
    edges = [("a target=", text), *((text, tag) for tag in tags)]
    nodes = [(node, "") for node in ("a target=", text, *tags)]
    assert_same_rows(export(spark, data_dir).select("src", "dst"), nodes + edges)
