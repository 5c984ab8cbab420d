"""Data-quality, sampling and delivered-file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import feeds, quality, sampling
from orderlens.plans.orders import cleaned_feed
from orderlens.schema import NUMERIC_IDS
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.tables import output_dir, read_table


def catalog_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Products sold but not in the catalog, and catalog products never sold."""
    return quality.catalog_coverage(cleaned_feed(spark, tables), read_table(spark, tables, "catalog"))


def price_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose line total is not catalog unit price x qty."""
    return quality.price_inconsistencies(cleaned_feed(spark, tables), read_table(spark, tables, "catalog"))


def domain_rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Orders breaking the value and pairing rules of the weight table."""
    return quality.domain_rule_violations(cleaned_feed(spark, tables), read_table(spark, tables, "draw_weights"))


def unit_price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose unit price is far from the product's median unit price."""
    return quality.unit_price_outliers(cleaned_feed(spark, tables))


def sample_orders(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 1% sample of cleaned orders by hashed order id."""
    return sampling.hash_sample(cleaned_feed(spark, tables), "order_id", 0.01, seed=42, tag="sample")


def approx_distinct_customers_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return sampling.approx_distinct_by(cleaned_feed(spark, tables), ["country"], "customer_id", "customers_estimate")


def approx_column_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    return sampling.approx_cardinality(cleaned_feed(spark, tables))


def approx_price_quantiles_by_category(spark: SparkSession, tables: str) -> DataFrame:
    return sampling.approx_quantiles_by(cleaned_feed(spark, tables), ["product_category"], "price")


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    return sampling.heavy_hitters(cleaned_feed(spark, tables), "product_id", "qty", 0.01)


def validate_feed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Check every delivered file against the manifest; write the report."""
    report = feeds.validate_files(read_table(spark, tables, "feed_files"), read_table(spark, tables, "order_feed"))
    path = f"{output_dir(spark, 'validate_feed_files')}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_file_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.repeated_deliveries(read_table(spark, tables, "order_feed"))


def late_orders_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.lateness_by_file(read_table(spark, tables, "order_feed"))


def export_orders_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned orders as a headed CSV folder (replacing earlier
    output) and read it back with the cleaned schema."""
    path = f"{output_dir(spark, 'export_orders_csv')}/orders"
    write_csv(cleaned_feed(spark, tables), path, mode="overwrite")
    return read_csv(spark, path, NUMERIC_IDS)
