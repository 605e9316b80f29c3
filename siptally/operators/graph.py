"""Iterative graph algorithms on edge tables.

Each iteration is materialized to scratch storage, so losing an executor recomputes one iteration
rather than the full lineage. The same pass detects hot keys, which are salted in the next join.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.operators.joins import hot_keys, join_salted, salted_join, with_salt
from siptally.sources.scratch import materialize, materialize_with_metrics


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    A root is a parent with no parent of its own. Nodes in or descended from a cycle have no root
    and are omitted. Uses pointer jumping: each iteration doubles the distance a pointer covers,
    so a chain of 1,000 edges takes 10 iterations.
    """
    edges, (hot_hashes,) = materialize_with_metrics(edges, "links", hot_keys("parent"))
    non_roots = edges.selectExpr("node AS parent", "true AS linked")
    pointers = salted_join(edges, non_roots, ["parent"], hot_hashes, "left").selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "linked IS NULL AS at_root"
    )
    metrics = [
        F.count_if("at_root"),
        F.expr("count_if(NOT at_root)"),
        hot_keys("ancestor"),
    ]
    resolved: list[DataFrame] = []
    while True:
        pointers, (n_resolved, n_pending, hot_hashes) = materialize_with_metrics(
            pointers, "pointers", *metrics
        )
        next_hops = reduce(DataFrame.union, resolved, pointers).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS steps",
            "at_root AS arrives",
        )
        resolved.append(pointers.filter("at_root"))
        # Every iteration resolves at least one node as long as any pending node can reach a root.
        if not n_resolved or not n_pending:
            return reduce(DataFrame.union, resolved).selectExpr(
                "node", "ancestor AS root", "depth"
            )
        joined = salted_join(
            pointers.filter("NOT at_root"), next_hops, ["ancestor"], hot_hashes
        )
        pointers = joined.selectExpr(
            "node",
            "further AS ancestor",
            "depth + steps AS depth",
            "arrives AS at_root",
        )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges with ``source``, ``target`` and ``weight``.

    Returns each ``node`` with its ``score`` and total incoming weight, ``in_weight``. Dangling
    nodes (no outgoing edges) distribute their score uniformly, so scores always sum to 1.
    """
    edges, (hot_hashes,) = materialize_with_metrics(edges, "edges", hot_keys("source"))
    endpoints = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
    )
    degrees = (
        edges.selectExpr(endpoints)
        .groupBy("node")
        .agg(
            F.expr("sum(outgoing) AS out_weight"), F.expr("sum(incoming) AS in_weight")
        )
    )
    nodes, (n_nodes,) = materialize_with_metrics(degrees, "nodes", F.count("node"))
    if not n_nodes:
        return nodes.selectExpr("node", "0D AS score", "in_weight")
    outgoing = salted_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], hot_hashes
    )
    transitions = materialize(
        outgoing.selectExpr("node", "target", "weight / out_weight part"), "steps"
    )
    # Repartition once for all iterations. Lost partitions are rebuilt from the materialized table.
    transitions = (
        with_salt(transitions, ["node"], hot_hashes)
        .repartition("node", *["salt"] * bool(hot_hashes))
        .cache()
    )

    # A node's score is the base score shared by all nodes plus its damped inflow, if any.
    def with_score(df: DataFrame, base_score: float, inflows: DataFrame) -> DataFrame:
        score = F.expr(f"{base_score!r}D + {damping!r}D * nvl(inflow, 0)")
        return join_salted(df, inflows, ["node"], hot_hashes, "left").withColumn(
            "score", score
        )

    base_score, inflows = 1 / n_nodes, nodes.selectExpr("node", "0D AS inflow").filter(
        "false"
    )
    for _ in range(iterations):
        flows = with_score(transitions, base_score, inflows).selectExpr(
            "target AS node", "score * part AS flow"
        )
        inflows, (total_inflow,) = materialize_with_metrics(
            flows.groupBy("node").agg(F.expr("sum(flow) AS inflow")),
            "inflows",
            F.sum("inflow"),
        )
        base_score = (1 - damping * total_inflow) / n_nodes
    transitions.unpersist()
    ranks = with_score(with_salt(nodes, ["node"], hot_hashes), base_score, inflows)
    return ranks.select("node", "score", "in_weight")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components per ``graph`` from undirected edges between ``a`` and ``b``.

    Returns ``graph``, ``node``, ``component`` (the component's smallest node) and the component's
    ``size``. Uses randomized contraction until no edges remain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The graph shrinks geometrically regardless
    of its diameter.
    """
    label_keys = ["graph", "label"]
    levels = []
    for level in count():
        edges, (n_edges, *hot_endpoints) = materialize_with_metrics(
            _normalize_edges(edges),
            "edges",
            F.count("a"),
            hot_keys("graph", "a"),
            hot_keys("graph", "b"),
        )
        if levels and not n_edges:
            break
        # Reusing a seed for two levels contracts all neighbours of a hub into one node.
        assignments = _assign_min_hash_labels(edges, seed=level // 2)
        labels, (hot_labels,) = materialize_with_metrics(
            assignments, "labels", hot_keys(*label_keys)
        )
        levels.append((labels, hot_labels))
        for endpoint, hot_hashes in zip("ab", hot_endpoints):
            edges = salted_join(
                edges,
                labels.withColumnRenamed("node", endpoint),
                ["graph", endpoint],
                hot_hashes,
            )
            edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)

    for level_labels, hot_labels in reversed(levels[:-1]):
        final_labels = labels.selectExpr("graph", "node AS label", "label AS final")
        labels = salted_join(
            level_labels, final_labels, label_keys, hot_labels, "left"
        ).selectExpr("graph", "node", "coalesce(final, label) AS label")
    labels, (hot_labels,) = materialize_with_metrics(
        labels, "labels", hot_keys(*label_keys)
    )
    components = labels.groupBy(*label_keys).agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return salted_join(labels, components, label_keys, hot_labels).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "graph", "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def _assign_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    min_endpoint = f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS lower"
    return (
        edges.selectExpr("graph", min_endpoint, "explode(array(a, b)) AS node")
        .groupBy("graph", "node")
        .agg(F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS label"))
    )
