"""Connected components against a union-find, including long chains."""

import random

from itemflow.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]            # one long chain
    rand = [(rnd.choice(nodes[40:]), rnd.choice(nodes[40:])) for _ in range(60)]
    edges = [(a, b) for a, b in chain + rand if a != b]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == union_find(nodes, edges)
