import random
from collections import Counter, defaultdict

import pytest

from siptally.operators import graph, joins
from siptally.plans.catalog import QUERIES
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows, get_distinct_matched_posts


@pytest.fixture(autouse=True)
def small_hubs(monkeypatch):
    """Lower the hot key threshold so that joins on the hubs of these small graphs are salted."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)


def reference_connected_components(edges):
    """Return ``(graph, node, component min node, component size)`` for ``(graph, a, b)`` edges."""
    neighbours = defaultdict(set)
    for graph_name, a, b in edges:
        if a != b:
            neighbours[graph_name, a].add((graph_name, b))
            neighbours[graph_name, b].add((graph_name, a))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = neighbours[node] & unvisited
            unvisited -= discovered
            component += discovered
        min_node = min(component)[1]
        rows += [(*node, min_node, len(component)) for node in component]
    return rows


def reference_page_rank(weights):
    outgoing, incoming = Counter(), Counter()
    for (source, target), weight in weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    nodes = outgoing.keys() | incoming.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(10):
        dangling = sum(scores[node] for node in nodes if node not in outgoing)
        inflow = Counter()
        for (source, target), weight in weights.items():
            inflow[target] += scores[source] * weight / outgoing[source]
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (inflow[n] + dangling / len(nodes))
            for n in nodes
        }
    return [(node, scores[node], incoming[node]) for node in nodes]


def iter_drink_reposts(data_dir):
    for post in get_distinct_matched_posts(data_dir):
        edge = post["user_id"], post["repost_of_user_id"]
        if post["mentions"] and None not in edge and edge[0] != edge[1]:
            yield post, edge


def test_find_forest_roots_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    star = [(node, -1) for node in range(1000, 1100)]
    cycles = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 503), (505, 504)]
    edges_df = create_local_table(
        spark, chain + star + cycles, "node bigint, parent bigint"
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, -1, 1) for node, _ in star
    ]
    assert_rows(graph.find_forest_roots(edges_df), expected)


def test_connected_components_of_paths_hubs_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [("path", node, node + 1) for node in range(-20, 400)]
    edges += [("hub", 77, node) for node in range(2000)]
    edges += [("random", rng.randrange(600), rng.randrange(600)) for _ in range(400)]
    edges += [("loop", 1, 1), ("pair", 2, 1), ("pair", 1, 2)]
    edges_df = create_local_table(spark, edges, "graph string, a long, b long")
    assert_rows(
        graph.connected_components(edges_df), reference_connected_components(edges)
    )


def test_page_rank_without_dangling_nodes(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (3, 1): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = graph.page_rank(
        create_local_table(spark, rows, "source long, target long, weight long")
    )
    assert_rows(ranks_df, reference_page_rank(weights))


def test_influencer_rank_matches_reference_page_rank(spark, data_dir):
    expected = reference_page_rank(
        Counter(edge for _, edge in iter_drink_reposts(data_dir))
    )
    assert sum(score for _, score, _ in expected) == pytest.approx(1)
    assert_rows(QUERIES["drink_influencer_rank"](spark, data_dir), expected)


def test_repost_circles_match_reference_connected_components(spark, data_dir):
    edges = [
        (c, *edge)
        for post, edge in iter_drink_reposts(data_dir)
        for c, _ in post["mentions"]
    ]
    assert_rows(
        QUERIES["drink_repost_circles"](spark, data_dir),
        reference_connected_components(edges),
    )
