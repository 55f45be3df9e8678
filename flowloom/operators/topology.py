"""Graph algorithms with addresses as nodes and flows as edges."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from flowloom.functions import kernels
from flowloom.functions.addresses import is_present, is_private
from flowloom.functions.labels import is_attack
from flowloom.operators.reshaping import union_tagged, with_totals
from flowloom.operators.sizing import SizedTable, find_hot_keys, look_up, materialize
from flowloom.session import checkpoint

# Target range of edges per merge task, balancing task overhead against memory use.
MIN_EDGES_PER_TASK = 25_000
MAX_LINKS_PER_TASK = 2_000_000

# Maximum number of hops explored between checkpoints.
MAX_STRIDE = 9

# Prune edges once there are at most this many per newly visited node.
EDGES_PER_REACHED_NODE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with the smallest node in its component.

    Edges are range partitioned, which spreads a high-degree node's edges across tasks. Each task
    computes its local components. Nodes that appear in several partitions connect those
    components, forming a much smaller graph for the next iteration, until no edges remain.
    """
    iteration_labels: list[DataFrame] = []
    remaining_edges = _symmetrise_edges(edges)
    while remaining_edges.rows or not iteration_labels:
        roots = checkpoint(
            remaining_edges.table.repartitionByRange(
                _merge_task_count(remaining_edges), "a", "b"
            )
            .mapInArrow(kernels.local_roots, "node string, root string")
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
        )
        iteration_labels.append(roots.select("node", "component").distinct())
        remaining_edges = _symmetrise_edges(
            roots.filter("root != component").selectExpr("root AS a", "component AS b")
        )

    components = iteration_labels.pop()
    for labels in reversed(iteration_labels):
        merge_mapping = materialize(components.toDF("component", "merged_into"))
        components = look_up(labels, merge_mapping, ["component"]).selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _symmetrise_edges(edges: DataFrame) -> SizedTable:
    return materialize(edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct())


def _merge_task_count(edges: SizedTable) -> int:
    parallelism = edges.table.sparkSession.sparkContext.defaultParallelism
    effective_parallelism = min(parallelism, edges.rows // MIN_EDGES_PER_TASK)
    return max(1, effective_parallelism, math.ceil(edges.rows / MAX_LINKS_PER_TASK))


def find_address_components(editions: Mapping[str, DataFrame]) -> DataFrame:
    """Label each edition's addresses with their connected component's smallest address and size.

    Flow direction and label are ignored. An isolated address forms its own component.
    """

    def build_node_id(ip_col: str) -> Column:
        return when(is_present(col(ip_col)), concat_ws("\n", "edition", ip_col))

    edges = (
        union_tagged(editions, "edition", "src_ip", "dst_ip")
        .select(build_node_id("src_ip").alias("a"), build_node_id("dst_ip").alias("b"))
        .selectExpr("coalesce(a, b) AS a", "coalesce(b, a) AS b")
        .filter("a IS NOT NULL")
    )
    members = connected_components(edges).withColumn("one", lit(1))
    return with_totals(members, ["component"], {"component_size": "one"}).selectExpr(
        r"substring_index(node, '\n', 1) AS edition",
        r"substr(node, instr(node, '\n') + 1) AS ip",
        r"substr(component, instr(component, '\n') + 1) AS component",
        "component_size",
    )


def find_reachable_from_attackers(flows: DataFrame) -> DataFrame:
    """Find all addresses reachable from an external attacker through any flows, benign or not.

    ``hops`` is the shortest path length and ``nearest_origin`` is the closest attacker, with ties
    broken by code point order.
    """
    valid_flows = flows.filter("src_ip IS NOT NULL AND dst_ip IS NOT NULL")
    origins = valid_flows.filter(is_attack() & ~is_private(col("src_ip"))).selectExpr(
        "src_ip AS ip"
    )
    return shortest_hops(
        valid_flows.selectExpr("src_ip AS ip", "dst_ip AS next_ip"), origins
    )


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over the edges from ``ip`` to ``next_ip``.

    Edges are materialized up front, salted for high-degree nodes, and joined to each frontier.
    Early frontiers are large and later ones small, so the number of hops between checkpoints
    grows. Edges into visited nodes are pruned only when many nodes have been visited.
    """
    distinct_edges = checkpoint(edges.distinct())
    hot_keys = materialize(find_hot_keys(distinct_edges, ["ip"]))

    def with_salt(table: DataFrame, salt_sql: str) -> DataFrame:
        if not hot_keys.rows:
            return table.withColumn("_salt", lit(0))
        joined = table.join(hot_keys.for_join(), "ip", "left").fillna({"_shares": 1})
        return joined.withColumn("_salt", expr(salt_sql)).drop("_shares")

    remaining_edges = materialize(
        with_salt(distinct_edges, "pmod(xxhash64(next_ip), _shares)")
    )
    newly_visited = materialize(
        origins.distinct().selectExpr("ip", "0 AS hops", "ip AS nearest_origin")
    )
    settled, depth, stride = [], 0, 1
    while not (frontier := newly_visited.table.filter(col("hops") == depth)).isEmpty():
        candidates = [newly_visited.table]
        if newly_visited.rows * EDGES_PER_REACHED_NODE >= remaining_edges.rows:
            visited_targets = newly_visited.renamed(ip="next_ip")
            remaining_edges = materialize(
                look_up(
                    remaining_edges.table, visited_targets, ["next_ip"], "left_anti"
                )
            )
            settled.append(candidates.pop())
        for _ in range(stride):
            salted_frontier = with_salt(frontier, "explode(sequence(0, _shares - 1))")
            frontier = _advance_frontier(
                salted_frontier.join(remaining_edges.for_join(), ["ip", "_salt"])
            )
            candidates.append(frontier)
        newly_visited = materialize(
            _keep_nearest_origin(reduce(DataFrame.union, candidates))
        )
        depth = depth + stride
        stride = min(3 * stride, MAX_STRIDE)
    return reduce(DataFrame.union, settled, newly_visited.table)


def _advance_frontier(frontier_edges: DataFrame) -> DataFrame:
    return _keep_nearest_origin(
        frontier_edges.selectExpr("next_ip AS ip", "hops + 1 AS hops", "nearest_origin")
    )


def _keep_nearest_origin(candidates: DataFrame) -> DataFrame:
    nearest = candidates.groupBy("ip").agg(
        expr("min(struct(hops, nearest_origin)) AS best")
    )
    return nearest.select("ip", "best.*")
