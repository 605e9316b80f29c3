"""Distributed metric-space join that partitions regions by pivots until each fits in one task.

A members DataFrame has ``region``, ``side``, ``set_id`` and ``weight``. It carries no shingles, so
replicating a member into several windows is cheap, and windows with an empty side are pruned before
any shingle sets are shuffled.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.llm.arrays import from_lists
from siptally.llm.batches import arrow_schema
from siptally.llm.components import label_components
from siptally.llm.tables import store, store_with_metrics
from siptally.llm.voronoi import BOTH, LEFT, PIVOTS, RIGHT, Members, MetricJoin
from siptally.operators.joins import broadcast_if_small, hot_keys, salted_join

# A member's weight is its shingle count plus this overhead, which also caps the members per task.
MEMBER_WEIGHT = 1_000

_ASSIGNMENT_SCHEMA = (
    "region bigint, child int, side int, set_id bigint, weight bigint, partner bigint"
)


def build_initial_regions(blocks: DataFrame, max_task_load: int) -> DataFrame:
    """Build regions that together cover every pair of sets sharing a block.

    Overlapping blocks are merged into one region so that each set is shuffled once. If the merged
    region exceeds ``max_task_load`` and its blocks are cheaper to join separately, each block
    becomes its own region.
    """
    labels = label_components(blocks.selectExpr("set_id AS a", "leader AS b"))
    weighted = blocks.withColumn("weight", F.col("n_shingles") + MEMBER_WEIGHT)
    entries = weighted.join(labels, "set_id")
    entries, (skewed_keys,) = store_with_metrics(
        entries, "neighbourhoods", hot_keys("label")
    )
    cost = F.expr("count(*) * CAST(sum(weight) AS double) AS work")
    split_costs = (
        entries.groupBy("label", "block")
        .agg(cost)
        .groupBy("label")
        .agg(F.expr("sum(work) w"))
    )
    by_component = (
        entries.select("label", "set_id", "weight").distinct().groupBy("label")
    )
    oversized = by_component.agg(cost, F.expr("sum(weight) AS load")).filter(
        F.col("load") > max_task_load
    )
    labels_to_split = (
        oversized.join(split_costs, "label")
        .filter("w < work")
        .selectExpr("label", "true AS chained")
    )
    flagged = salted_join(
        entries, store(labels_to_split, "chained"), ["label"], skewed_keys, "left"
    )
    region = "if(chained, block, label) AS region"
    return flagged.selectExpr(region, f"{BOTH} AS side", "set_id", "weight").distinct()


def join_regions(
    members: DataFrame, sets: DataFrame, metric_join: MetricJoin, max_task_load: int
) -> DataFrame:
    """Return the edges (``a``, ``b``) from all regions, possibly with duplicates and self-loops.

    Regions that exceed ``max_task_load`` are split recursively by pivots, as long as each split at
    least halves the load. Any that are still oversized are partitioned into tiles.
    """
    members = members.withColumn("parent_load", F.lit(2**63 - 1))
    edges, leaves = [], []
    for depth in count():
        members, (skewed_keys,) = store_with_metrics(
            members, "regions", hot_keys("region")
        )
        loads = members.groupBy("region").agg(
            F.expr("sum(weight) AS load"),
            F.expr(f"sum(if(side = {RIGHT}, 0, weight)) AS left_load"),
            F.expr(f"sum(if(side = {LEFT}, 0, weight)) AS right_load"),
            F.expr(
                f"sum(weight) BETWEEN {max_task_load + 1} AND max(parent_load) DIV 2 AS divisible"
            ),
            F.expr(f"count(*) > 1 AND bit_or(side) = {BOTH} AS has_pairs"),
        )
        loads, (n_splittable,) = store_with_metrics(
            loads.filter("has_pairs"), "loads", F.count_if("divisible")
        )
        with_loads = salted_join(members, loads, ["region"], skewed_keys)
        leaves.append(with_loads.filter("NOT divisible"))
        if not n_splittable:
            break
        assignments = store(
            _split_regions(
                with_loads.filter("divisible"), sets, metric_join, max_task_load, depth
            ),
            "places",
        )
        edges.append(
            assignments.filter("child IS NULL").selectExpr(
                "set_id AS a", "partner AS b"
            )
        )
        members = salted_join(
            assignments.filter("child IS NOT NULL"), loads, ["region"], skewed_keys
        ).selectExpr(
            "xxhash64(region, child) AS region",
            "side",
            "set_id",
            "weight",
            "load AS parent_load",
        )
    tiles = _with_sets(
        _tile_regions(reduce(DataFrame.unionByName, leaves), max_task_load), sets
    )

    def join_tile(table: pa.Table) -> pa.Table:
        pairs = np.concatenate(list(metric_join.join(_members(table))))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    tile_edges = tiles.groupBy("region", "row", "column").applyInArrow(
        join_tile, "a bigint, b bigint"
    )
    return store(reduce(DataFrame.union, edges, tile_edges), "links")


def _with_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join members to their sets, broadcasting ``members`` if small so sets are shuffled only once."""
    return sets.join(broadcast_if_small(members), "set_id")


def _members(table: pa.Table) -> Members:
    ids = table["set_id"].to_numpy()
    sides = table["side"].to_numpy()
    return Members(ids, sides, *from_lists(table["shingles"]))


def _split_regions(
    members: DataFrame,
    sets: DataFrame,
    metric_join: MetricJoin,
    max_task_load: int,
    depth: int,
) -> DataFrame:
    """Return each member's ``child`` region assignments and its edges to pivots (``partner``).

    Each region is processed in buckets sized by ``max_task_load``, with the pivots replicated to
    every bucket.
    """
    rank = f"row_number() OVER (PARTITION BY region ORDER BY xxhash64(set_id, {depth}))"
    n_buckets = f"ceil(load / {max_task_load})"
    columns = ["region", "side", "set_id", "weight"]
    pivots = members.withColumn("pivot", F.expr(rank)).filter(F.col("pivot") <= PIVOTS)
    pivots = pivots.selectExpr(
        *columns, "true AS pivot", f"explode(sequence(0, {n_buckets} - 1))"
    )
    bucketed = members.selectExpr(
        *columns, "false AS pivot", f"pmod(set_id, {n_buckets}) AS stripe"
    )
    schema = arrow_schema(_ASSIGNMENT_SCHEMA)

    def split_bucket(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        is_pivot = table["pivot"].to_numpy()
        table = table.filter(is_pivot | ~np.isin(ids, ids[is_pivot])).sort_by("set_id")
        split = metric_join.split(
            _members(table), np.flatnonzero(table["pivot"].to_numpy())
        )
        assignments = {
            name: table[name].take(split.rows)
            for name in ("region", "set_id", "weight")
        }
        parts = [
            pa.table({**assignments, "child": split.children, "side": split.sides}),
            pa.table({"set_id": split.links[:, 0], "partner": split.links[:, 1]}),
        ]
        return (
            pa.concat_tables(parts, promote_options="default")
            .select(schema.names)
            .cast(schema)
        )

    with_shingles = _with_sets(bucketed.union(pivots), sets)
    return with_shingles.groupBy("region", "stripe").applyInArrow(
        split_bucket, _ASSIGNMENT_SCHEMA
    )


def _tile_regions(members: DataFrame, max_task_load: int) -> DataFrame:
    """Split each side into buckets sized by ``max_task_load``, with one tile per left-right pair."""
    n_rows, n_columns = (
        f"ceil({side}_load / {max_task_load})" for side in ("left", "right")
    )
    bucket_pairs = members.selectExpr(
        "region",
        "side",
        "set_id",
        f"pmod(set_id, if(side = {RIGHT}, {n_columns}, {n_rows})) AS own",
        f"explode(sequence(0, if(side = {RIGHT}, {n_rows}, {n_columns}) - 1)) AS other",
    )
    side = f"if(side != {BOTH} OR own = other, side, if(own < other, {LEFT}, {RIGHT}))"
    return bucket_pairs.withColumn("side", F.expr(side)).selectExpr(
        "region",
        "side",
        "set_id",
        f"if(side = {RIGHT}, other, own) AS row",
        f"if(side = {RIGHT}, own, other) AS column",
    )
