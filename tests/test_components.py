"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from orderlens.operators.components import connected_components


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def found(spark, links, kind="bigint"):
    frame = spark.createDataFrame(links, f"u {kind}, v {kind}")
    rows = connected_components(frame, "u", "v").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_hub_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1500)]
    hub = [(9000, 5000 + i) for i in range(800)]
    noise = [(rng.randrange(20_000, 20_400), rng.randrange(20_000, 20_400)) for _ in range(180)]
    odd = [(7, 7), (None, 3), (8, None), (1000, 1001)]
    links = chain + hub + noise + odd
    rng.shuffle(links)
    assert found(spark, links) == expected(links)


def test_text_nodes_and_no_links(spark):
    assert found(spark, [("b", "c"), ("c", "a"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert found(spark, []) == {}
