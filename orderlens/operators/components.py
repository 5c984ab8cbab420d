"""Connected components of a large graph given as a table of links.

Each round, every node moves to the neighbour (or itself) that comes first in
a random order drawn for the round, and the links move along. Nodes that share
a target merge, so the graph shrinks by a constant factor each round and a
chain of n links settles in a number of rounds that grows with log(n). The
rounds' small maps are then joined, last round first, into one label per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links``; ``component`` is the
    smallest node that can be reached. Links with a NULL end are ignored; a
    node linked to itself only is its own component."""
    given = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges, moves = materialize(given, "components"), []
    while not edges.isEmpty():
        moves.append(materialize(_first_neighbours(edges, len(moves)), "components"))
        edges = materialize(_moved(edges, moves[-1]), "components")
    if not moves:
        return given.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = moves.pop()
    while moves:
        later = labels.select(F.col("node").alias("target"), F.col("target").alias("last"))
        labels = materialize(
            moves.pop().join(later, "target", "left").select("node", F.coalesce("last", "target").alias("target")),
            "components",
        )
    smallest = materialize(labels.groupBy("target").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "target").select("node", "component")


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """The node's neighbour, itself included, that has the smallest hash."""
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    order = F.xxhash64(F.lit(seed), F.col("e.b"))
    near = both.groupBy(F.col("e.a").alias("node")).agg(F.min_by("e.b", order).alias("target"))
    closer = F.xxhash64(F.lit(seed), "target") < F.xxhash64(F.lit(seed), "node")
    return near.select("node", F.when(closer, F.col("target")).otherwise(F.col("node")).alias("target"))


def _moved(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """The links between the nodes' new places, each once, without loops."""
    a, b = (moves.select(F.col("node").alias(c), F.col("target").alias(f"{c}_to")) for c in ("a", "b"))
    return (
        edges.join(a, "a").join(b, "b").where("a_to <> b_to")
        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct()
    )
