"""Synthetic orders that show the trends of real ones but none of their buyers
or payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash
from orderlens.functions.parse import payment_succeeded
from orderlens.operators.generation import cumulative_bounds, drawn_instant, index_within, invented_name, weighted_choice, with_random_ids
from orderlens.operators.weights import observations
from orderlens.sources.tables import materialize

PRODUCT = ("product_id", "product_name", "product_category", "qty", "price")


def learned_weights(orders: DataFrame) -> DataFrame:
    """How often each value was seen, per draw and given value, with the payment
    outcomes of each payment type."""
    failed = ~payment_succeeded("payment_txn_success")
    seen = observations(orders, failed & F.col("failure_reason").isNotNull(), F.col("datetime"))
    outcomes = orders.where(failed.isNotNull()).select(
        F.lit("failed").alias("draw"), F.col("payment_type").alias("given"), failed.cast("string").alias("value")
    )
    return seen.unionByName(outcomes).groupBy("draw", "given", "value").agg(F.count(F.lit(1)).alias("weight"))


def generate_lookalikes(orders: DataFrame, seed: int = 1234) -> DataFrame:
    """As many new orders as the stored cleaned ``orders``, with ids from 1.

    Product, quantity and price are copied together from a uniformly drawn
    order; other values are drawn by their share, country and month given the
    category, city and hour given the country, outcome and failure reason given
    the payment type. Every draw hashes the seed and the new order id, so the
    partitioning doesn't matter."""
    spark, n = orders.sparkSession, orders.count()
    bounds = materialize(cumulative_bounds(learned_weights(orders)), "learned-bounds")
    numbered = index_within(orders.select("order_id", *PRODUCT), [], ["order_id"], "_source").drop("order_id")

    df = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    df = df.withColumn("_source", F.pmod(uniform_hash(seed, "source", "order_id"), F.lit(max(n, 1)))).join(numbered, "_source")
    category, country, payment = F.col("product_category"), F.col("country"), F.col("payment_type")
    for draw, out, given in (
        ("country_given_category", "country", category),
        ("month", "_month", category),
        ("city", "city", country),
        ("hour", "_hour", country),
        ("year", "_year", None),
        ("payment_type", "payment_type", None),
        ("website", "ecommerce_website_name", None),
        ("failed", "_failed", payment),
        ("failure_reason", "_reason", payment),
    ):
        df = weighted_choice(df, bounds, draw, out, seed, given=given)
    failed = F.coalesce(F.col("_failed") == "true", F.lit(False))
    return with_random_ids(df, seed).select(
        "order_id",
        "customer_id",
        invented_name(seed, "order_id").alias("customer_name"),
        "product_id",
        "product_name",
        "product_category",
        "payment_type",
        F.col("qty").cast("bigint").alias("qty"),
        F.col("price").cast("double").alias("price"),
        drawn_instant(seed, "order_id").alias("datetime"),
        "country",
        "city",
        "ecommerce_website_name",
        "payment_txn_id",
        (~failed).alias("payment_txn_success"),
        F.when(failed, F.coalesce("_reason", F.lit(""))).otherwise("").alias("failure_reason"),
    )
