"""Observed draw frequencies: testing generated orders against the weight
table, and fitting weights from real orders.

Each order is unrolled into one (draw, given, value) observation per draw
with ``inline``, then counted in a single aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.generation import country_given_category


def _obs(draw: str, given: Column | None, value: Column, when: Column | None = None) -> Column:
    s = F.struct(
        F.lit(draw).alias("draw"),
        (given.cast("string") if given is not None else F.lit(None).cast("string")).alias("given"),
        value.cast("string").alias("value"),
    )
    return s if when is None else F.when(when, s)


def observations(orders: DataFrame, reason_rows: Column, wall_clock: Column) -> DataFrame:
    """(draw, given, value) per order and draw. ``reason_rows`` marks the
    rows observed for the failure-reason draw, ``wall_clock`` is the order
    time as UTC wall clock."""
    cat, country, pay = F.col("product_category"), F.col("country"), F.col("payment_type")
    cells = F.array_compact(
        F.array(
            _obs("category", None, cat),
            _obs("payment_type", None, pay),
            _obs("website", None, F.col("ecommerce_website_name")),
            _obs("year", None, F.year(wall_clock)),
            _obs("country", None, country),
            _obs("month", cat, F.month(wall_clock)),
            _obs("hour", country, F.hour(wall_clock)),
            _obs("city", country, F.col("city")),
            _obs("country_given_category", cat, country),
            _obs("failure_reason", pay, F.col("failure_reason"), reason_rows),
        )
    )
    return orders.select(F.inline(cells))


def observed_counts(obs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(draw, given, value, observed, n): n sums a (draw, given)'s rows, only
    those with ``known`` values if these are given."""
    counts = obs.groupBy("draw", "given", "value").agg(F.count(F.lit(1)).alias("observed"))
    if known is not None:
        c, k = counts.alias("c"), known.alias("k")
        counts = c.join(k, same("c", "k", "draw") & same("c", "k", "given") & same("c", "k", "value"), "left_semi")
    # One window row per value of a (draw, given): bounded by the value count.
    return counts.withColumn("n", F.sum("observed").over(Window.partitionBy("draw", "given")))


def same(a: str, b: str, column: str) -> Column:
    """NULL-safe equality of ``column`` between aliased frames a and b."""
    return F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))


def draw_chances(weights: DataFrame) -> DataFrame:
    """(draw, given, value, p) for every weight row except affinities, and every
    (category, country) pair. Countries are drawn given the category, so a
    country's own chance is that within each category times the category's."""
    listed = weights.where(~F.col("draw").isin("country", "country_affinity")).select("draw", "given", "value", "weight")
    listed = listed.unionByName(country_given_category(weights)).distinct()
    chances = listed.withColumn("p", F.col("weight") / F.sum("weight").over(Window.partitionBy("draw", "given"))).drop("weight")
    category = chances.where("draw = 'category'").select(F.col("value").alias("given"), F.col("p").alias("p_category"))
    within = chances.where("draw = 'country_given_category'").join(category, "given")
    shares = within.groupBy("value").agg(F.sum(F.col("p") * F.col("p_category")).alias("p"))
    countries = weights.where("draw = 'country'").select("draw", "given", "value").distinct().join(shares, "value", "left")
    return chances.unionByName(countries.select("draw", "given", "value", F.coalesce("p", F.lit(0.0)).alias("p")))


def weight_fit(orders: DataFrame, weights: DataFrame, wall_clock: Column, failed: Column, known_only: bool = False) -> DataFrame:
    """Observed vs expected count and z-score for every weight row (except
    affinities) and every (category, country) pair. With ``known_only``, values
    without a weight, such as injected faults, don't count as draws."""
    obs = observations(orders, failed, wall_clock)
    expected = draw_chances(weights)
    counts = observed_counts(obs, expected if known_only else None)
    totals = counts.select("draw", "given", "n").distinct()
    e, c, t = expected.alias("e"), counts.alias("c"), totals.alias("t")
    joined = e.join(c, same("e", "c", "draw") & same("e", "c", "given") & same("e", "c", "value"), "left").join(
        t, same("e", "t", "draw") & same("e", "t", "given"), "left"
    )
    n = F.coalesce(F.col("t.n"), F.lit(0)).cast("double")
    p = F.col("e.p")
    observed = F.coalesce(F.col("c.observed"), F.lit(0)).cast("bigint")
    expected_n = n * p
    sd = F.sqrt(n * p * (F.lit(1.0) - p))
    return joined.select(
        F.col("e.draw").alias("draw"),
        F.col("e.given").alias("given"),
        F.col("e.value").alias("value"),
        observed.alias("observed"),
        expected_n.alias("expected"),
        F.when(sd != 0, (observed - expected_n) / sd).alias("z"),
    )


def fit_weights(orders: DataFrame, wall_clock: Column) -> DataFrame:
    """Weights in the weight-table shape, each the number of orders with
    that value (and given value); failure reasons over rows with one."""
    obs = observations(orders, F.col("failure_reason").isNotNull(), wall_clock)
    return obs.groupBy("draw", "given", "value").agg(F.count(F.lit(1)).alias("weight"))
