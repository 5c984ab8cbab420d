"""Merging keyed batches and linking orders that share ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.sources.tables import materialize
from orderlens.streaming.state import BATCH, CHANGE, append, current, difference, read_changes


def merge_into(path: str, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge ``batch``, which holds each ``key`` once, into the table of changes
    at ``path``: a batch row replaces the stored row with the same key, other
    rows stay. Returns the changes; merging the same batch again makes none."""
    stored = read_changes(batch.sparkSession, path, batch.schema)
    last = stored.agg(F.max(BATCH)).first()[0]
    if last is None:
        number, changed = 0, batch.withColumn(CHANGE, F.lit(1))
    else:
        batch = materialize(batch, "merged-batch")
        met = current(stored.join(batch.select(key), key, "left_semi").select(*stored.columns))
        number, changed = last + 1, difference(met, batch)
    append(changed, path, number)
    return read_changes(batch.sparkSession, path, batch.schema).where(F.col(BATCH) == number).drop(BATCH)


def linked_groups(pairs: DataFrame, left: str = "order_id", right: str = "payment_txn_id") -> DataFrame:
    """Connected components of distinct (left, right) pairs, two pairs being
    linked when they share a left or a right value. Every pair gets
    ``group_id`` = the smallest left value of its component, and
    ``group_size``, the pairs in the component."""
    pairs = materialize(pairs.select(left, right).distinct(), "linked-pairs")
    types = [pairs.schema[c].dataType for c in (left, right)]

    def node(side: int, value) -> Column:
        """Left and right values as different nodes; left ones sort first."""
        own = [F.lit(side), *(value if i == side else F.lit(None).cast(t) for i, t in enumerate(types))]
        return F.struct(*[c.alias(n) for c, n in zip(own, ("side", "l", "r"))])

    links = pairs.select(node(0, F.col(left)).alias("a"), node(1, F.col(right)).alias("b"))
    found = connected_components(links, "a", "b").where("node.side = 0")
    labels = pairs.join(found.select(F.col("node.l").alias(left), F.col("component.l").alias("group_id")), left)
    sizes = materialize(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "linked-sizes")
    return labels.join(sizes, "group_id").select(left, right, "group_id", "group_size")
