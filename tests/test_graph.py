"""Connected components against a brute-force union-find."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from classgrid.operators.graph import connected_components


def brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("abcdefghijklmnop"), st.sampled_from("abcdefghijklmnop")), max_size=30))
def test_matches_union_find(spark, edges):
    df = spark.createDataFrame(edges or [("a", "a")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_force(edges)


def test_long_chain(spark):
    names = [f"n{i:03d}" for i in range(200)]
    edges = list(zip(names[1:], names[:-1]))[::-1]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 200


def test_falling_chain_needs_few_rounds(spark, monkeypatch):
    from classgrid.operators import graph

    steps = []
    monkeypatch.setattr(graph, "_large_star", lambda edges, step=graph._large_star: steps.append(1) or step(edges))
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in reversed(range(300))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 301
    assert len(steps) <= 12


def test_groups_already_found_need_no_round(spark, monkeypatch):
    from classgrid.operators import graph

    steps = []
    monkeypatch.setattr(graph, "_large_star", lambda edges, step=graph._large_star: steps.append(1) or step(edges))
    stars = [("a", "b"), ("c", "a"), ("d", "e")]
    for edges, rounds in ((stars, 0), ([*stars, ("e", "c")], 1)):
        steps.clear()
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
        assert got == brute_force(edges)
        assert len(steps) == rounds
