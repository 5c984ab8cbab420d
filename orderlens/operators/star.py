"""A fact table with dimension tables, the form report tools load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension name -> the order columns it holds.
ORDER_DIMENSIONS = {
    "product": ("product_id", "product_name", "product_category"),
    "customer": ("customer_id", "customer_name"),
    "place": ("country", "city"),
    "payment": ("payment_type", "payment_txn_success", "failure_reason"),
    "shop": ("ecommerce_website_name",),
}


def _with_dimension(df: DataFrame, dimension: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on all ``columns``, NULLs being equal; the columns stay once."""
    other = dimension.select(*[F.col(c).alias(f"_{c}") for c in columns], *[c for c in dimension.columns if c not in columns])
    matches = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return df.join(other, matches, how).drop(*[f"_{c}" for c in columns])


def write_star(orders: DataFrame, path: str, dimensions: Mapping[str, Sequence[str]] = ORDER_DIMENSIONS) -> None:
    """Write each dimension's distinct combinations under a number of their own,
    then the fact table with one key per dimension, replacing earlier tables.

    ``orders`` should be stored, as it is read once per table. Dimensions are
    joined as stored tables, so small ones are broadcast by their size and a
    frequent customer or product can be split in the others."""
    spark, fact = orders.sparkSession, orders
    for name, columns in dimensions.items():
        numbered = orders.select(*columns).distinct().withColumn(f"{name}_key", F.monotonically_increasing_id())
        numbered.write.mode("overwrite").parquet(f"{path}/{name}")
        fact = _with_dimension(fact, spark.read.parquet(f"{path}/{name}"), columns).drop(*columns)
    fact.write.mode("overwrite").parquet(f"{path}/fact")


def read_star(orders: DataFrame, path: str, dimensions: Mapping[str, Sequence[str]] = ORDER_DIMENSIONS) -> DataFrame:
    """The written tables joined again: the columns of ``orders``, then the keys."""
    spark = orders.sparkSession
    out = spark.read.parquet(f"{path}/fact")
    for name in dimensions:
        out = out.join(spark.read.parquet(f"{path}/{name}"), f"{name}_key")
    return out.select(*orders.columns, *[f"{name}_key" for name in dimensions])
