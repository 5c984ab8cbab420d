"""Finding which traits of orders go together, without prior knowledge."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize


def order_traits() -> dict[str, Column]:
    """The traits compared, in order: what, how, where and when was bought."""
    named = ("product_category", "payment_type", "ecommerce_website_name", "country", "failure_reason")
    clock = {"year": F.year, "month": F.month, "weekday": lambda c: F.weekday(c) + 1, "hour": F.hour}
    return {c: F.col(c) for c in named} | {name: part("datetime").cast("string") for name, part in clock.items()}


def trait_pairs(orders: DataFrame, traits: Mapping[str, Column]) -> DataFrame:
    """How often each two values of different traits meet, against how often
    they would by chance: observed and expected orders, the z-score, and the
    ``strength`` of the two traits' association (Cramer's V). Values that never
    meet are included and NULL is a value.

    Orders are read once. Everything after the first count works on one row per
    pair of occurring values, which is as large as the result."""
    pairs = [
        F.struct(F.lit(a).alias("trait_a"), F.col(a).alias("value_a"), F.lit(b).alias("trait_b"), F.col(b).alias("value_b"))
        for a, b in combinations(traits, 2)
    ]
    keys = ["trait_a", "value_a", "trait_b", "value_b"]
    rows = orders.select(*[c.alias(name) for name, c in traits.items()]).select(F.inline(F.array(*pairs)))
    met = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("observed")), "trait-pairs")

    def side(value: str, n: str) -> DataFrame:
        return met.groupBy("trait_a", "trait_b", value).agg(F.sum("observed").alias(n))

    every = side("value_a", "n_a").join(side("value_b", "n_b"), ["trait_a", "trait_b"])
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    cells = every.alias("e").join(met.alias("m"), same, "left").select("e.*", F.coalesce("m.observed", F.lit(0)).alias("observed"))

    totals = met.groupBy("trait_a", "trait_b").agg(F.sum("observed").alias("n"))
    n, expected = F.col("n"), F.col("expected")
    cells = cells.join(totals, ["trait_a", "trait_b"]).withColumn("expected", F.col("n_a").cast("double") * F.col("n_b") / n)
    cells = materialize(cells, "trait-cells")
    smaller = F.least(F.count_distinct(F.struct("value_a")), F.count_distinct(F.struct("value_b")))
    chi = F.sum((F.col("observed") - expected) ** 2 / expected)
    strengths = cells.groupBy("trait_a", "trait_b").agg(F.when(smaller > 1, F.sqrt(F.try_divide(chi, F.max(n) * (smaller - 1)))).alias("strength"))
    root = F.sqrt(expected * (1 - F.col("n_a") / n) * (1 - F.col("n_b") / n))
    z = F.when(root != 0, F.try_divide(F.col("observed") - expected, root)).alias("z")
    return cells.join(strengths, ["trait_a", "trait_b"]).select(*keys, "observed", "expected", z, "strength")
