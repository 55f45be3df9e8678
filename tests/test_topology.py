"""Tests that compare graph jobs with a pure-Python breadth-first search."""

import random
import re
from collections import defaultdict

import pytest

from flowloom.operators import sizing, topology
from flowloom.operators.sizing import local_table
from flowloom.queries import addresses
from flowloom.queries.common_sql import BOTH_EDITIONS, IS_ATTACK
from tests.support import run_sql


def search(edges, origins):
    """Map each reachable node to (hop count, nearest origin), breaking ties by smallest origin."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (target, (hops + 1, origin))
            for node, (hops, origin) in frontier.items()
            for target in adjacency[node] - visited.keys()
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    return visited


def find_connected_components(edges):
    """Yield the node set of each connected component, ignoring None and '' endpoints."""
    bidirectional_edges = [
        edge for a, b in edges if a and b for edge in [(a, b), (b, a)]
    ]
    unvisited = {node for edge in edges for node in edge if node}
    while unvisited:
        members = set(search(bidirectional_edges, [min(unvisited)]))
        unvisited -= members
        yield members


def test_address_components(rows_of, any_dir):
    flows = run_sql(f"SELECT edition, src_ip, dst_ip FROM ({BOTH_EDITIONS})", any_dir)
    expected = [
        (edition, ip, component_id, len(members))
        for edition in ("lab", "store")
        for members in find_connected_components(
            [flow[1:] for flow in flows if flow[0] == edition]
        )
        for component_id in [min(members)]
        for ip in members
    ]
    assert sorted(rows_of(addresses.address_components)) == sorted(expected)


@pytest.mark.parametrize("shape", ["path", "star", "sparse"])
def test_components_that_span_many_tasks(spark, monkeypatch, shape):
    monkeypatch.setattr(topology, "MAX_LINKS_PER_TASK", 150)
    rng = random.Random(1)
    nodes = [f"{rng.choice('aé～😀')}{i}" for i in rng.sample(range(9999), 900)]
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(600)],
    }[shape]
    components_df = topology.connected_components(
        local_table(spark, edges, "a string, b string")
    )
    expected = [
        (node, min(members))
        for members in find_connected_components(edges)
        for node in members
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_attack_reach(rows_of, any_dir):
    from_clause = "lab_flows WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL"
    flows = run_sql(f"SELECT src_ip, dst_ip, {IS_ATTACK} FROM {from_clause}", any_dir)
    private_ip_re = re.compile(r"10\.|192\.168\.|172\.(1[6-9]|2\d|30|31)\.")
    origins = {
        source
        for source, _, is_attack in flows
        if is_attack and not private_ip_re.match(source)
    }
    expected = [
        (ip, *path_info)
        for ip, path_info in search([flow[:2] for flow in flows], origins).items()
    ]
    assert sorted(rows_of(addresses.attack_reach)) == sorted(expected)


def test_shortest_hops_on_long_chain_with_hub_cycles_and_ties(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_SALT", 5)
    edges = [(f"n{i}", f"n{i + 1}") for i in range(17)]
    edges += [
        ("n9", "n2"),
        ("n3", "n3"),
        ("b", "n1"),
        ("a", "x"),
        ("x", "n2"),
        ("lost", "n5"),
    ]
    edges += [("x", f"leaf{i}") for i in range(20)]
    origins = ["n0", "a", "b"]
    hops_df = topology.shortest_hops(
        local_table(spark, edges, "ip string, next_ip string"),
        local_table(spark, zip(origins), "ip string"),
    )
    expected = [(ip, *path_info) for ip, path_info in search(edges, origins).items()]
    assert sorted(hops_df.collect()) == sorted(expected)


def test_chain_with_unreachable_hub_materializes_edges_once(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_SALT", 100)
    materialized = []

    def spy_materialize(df):
        materialized.append(df.columns)
        return sizing.materialize(df)

    monkeypatch.setattr(topology, "materialize", spy_materialize)
    edges = [(f"n{i}", f"n{i + 1}") for i in range(25)]
    edges += [("hub", f"leaf{i}") for i in range(1000)]
    hops_df = topology.shortest_hops(
        local_table(spark, edges, "ip string, next_ip string"),
        local_table(spark, [("n0",)], "ip string"),
    )
    assert set(hops_df.collect()) == {(f"n{i}", i, "n0") for i in range(26)}
    assert (
        sum("next_ip" in columns for columns in materialized) == 1
        and len(materialized) < 10
    )
