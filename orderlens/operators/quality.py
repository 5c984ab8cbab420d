"""Data-quality checks of cleaned orders against reference tables.

The catalog can be as large as the order table, so checks against it are
plain equi-joins that the optimizer may broadcast or shuffle by size. The
weight table is small by construction (a few hundred rows, fixed), and
rules read it through joins on (draw, given, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize


def catalog_coverage(orders_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product id in the orders or the catalog: whether the
    catalog lists it, and its orders and units (0 when never sold)."""
    sold = orders_df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("qty").cast("bigint").alias("units")
    )
    listed = catalog.select("product_id", F.lit(True).alias("_listed")).distinct()
    both = sold.join(listed, on="product_id", how="full_outer")
    return both.select(
        "product_id",
        F.coalesce("_listed", F.lit(False)).alias("in_catalog"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
    )


def price_inconsistencies(orders_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders whose line total differs from catalog unit price x qty, or
    whose product or unit price is missing from the catalog."""
    prices = catalog.select("product_id", F.col("unit_price").alias("_unit_price"))
    joined = orders_df.select("order_id", "product_id", "qty", "price").join(prices, on="product_id", how="left")
    expected = (F.col("_unit_price") * F.col("qty")).cast("decimal(23,2)")
    out = joined.select("order_id", "product_id", "qty", "price", expected.alias("expected_price"))
    out = out.where(F.col("expected_price").isNull() | (F.col("expected_price") != F.col("price")))
    return out.withColumn("difference", (F.col("price") - F.col("expected_price")).cast("decimal(24,2)"))


def _allowed(weights: DataFrame, draw: str, given: bool) -> DataFrame:
    cols = [F.col("given").alias("_given")] if given else []
    return weights.where(F.col("draw") == draw).select(*cols, F.col("value").alias("_value")).distinct()


def domain_rule_violations(orders_df: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per (order, broken rule); ``value`` is the offending cell.

    Rules: unknown_country, city_not_in_country (known country only),
    unknown_category, unknown_payment_type, unknown_website,
    reason_not_for_payment_type (non-NULL reason), year_out_of_range,
    non_positive_qty. Each membership test is a left anti join on the
    small weight table.
    """
    o = orders_df.select(
        "order_id",
        "country",
        "city",
        "product_category",
        "payment_type",
        "ecommerce_website_name",
        "failure_reason",
        "qty",
        F.year("datetime").cast("string").alias("_year"),
    )
    o = materialize(o, "domain-values")  # every rule reads it

    def marginal(rule: str, column: str, draw: str) -> DataFrame:
        allowed = _allowed(weights, draw, False)
        return o.join(allowed, o[column] == allowed["_value"], "left_anti").select(
            "order_id", F.lit(rule).alias("rule"), F.col(column).cast("string").alias("value")
        )

    def conditional(rule: str, parent: str, column: str, draw: str, rows: DataFrame) -> DataFrame:
        allowed = _allowed(weights, draw, True)
        cond = (rows[parent] == allowed["_given"]) & (rows[column] == allowed["_value"])
        return rows.join(allowed, cond, "left_anti").select(
            "order_id", F.lit(rule).alias("rule"), F.col(column).alias("value")
        )

    countries = _allowed(weights, "country", False)
    known_country = o.join(countries, o["country"] == countries["_value"], "left_semi")
    parts = [
        marginal("unknown_country", "country", "country"),
        conditional("city_not_in_country", "country", "city", "city", known_country),
        marginal("unknown_category", "product_category", "category"),
        marginal("unknown_payment_type", "payment_type", "payment_type"),
        marginal("unknown_website", "ecommerce_website_name", "website"),
        conditional("reason_not_for_payment_type", "payment_type", "failure_reason", "failure_reason", o.where(F.col("failure_reason").isNotNull())),
        marginal("year_out_of_range", "_year", "year"),
        o.where(F.col("qty") <= 0).select("order_id", F.lit("non_positive_qty").alias("rule"), F.col("qty").cast("string").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unit_price_outliers(orders_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Orders whose unit price (price / qty) deviates from the median unit
    price of the same product by more than ``threshold`` (relative).

    The median is exact (``median`` aggregate, mean of the two middle
    values for an even count); its buffer counts distinct unit prices, so a
    product on a large share of the rows stays small. The medians are stored
    and joined back by product id, so that a common product's rows can be
    split over several tasks.
    """
    rows = orders_df.where(F.col("qty") > 0).select(
        "order_id", "product_id", (F.col("price").cast("double") / F.col("qty")).alias("unit_price")
    )
    med = materialize(rows.groupBy("product_id").agg(F.median("unit_price").alias("median_unit_price")), "median-prices")
    joined = rows.join(med, on="product_id").where(F.col("median_unit_price") != 0)
    dev = F.abs(F.col("unit_price") - F.col("median_unit_price")) / F.col("median_unit_price")
    return joined.select("order_id", "product_id", "unit_price", "median_unit_price", dev.alias("deviation")).where(
        F.col("deviation") > threshold
    )

