"""Connected components against a union-find, long chains included."""

import random

from clinigrid.operators.components import connected_components


def test_components_match_union_find(spark):
    pick = random.Random(5)
    order = list(range(3_000))
    pick.shuffle(order)
    edges = list(zip(order[:700], order[1:701]))  # one long chain in shuffled order
    edges += [(order[800], x) for x in order[801:1_500]]  # a hub
    edges += [(pick.choice(order[1_500:]), pick.choice(order[1_500:])) for _ in range(900)] + [(7, 7)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {x: root(x) for x in parent} and len(found) == len(parent)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
