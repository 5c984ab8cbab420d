"""Synthetic data jobs: generate orders with planted trends, corrupt them
with known faults, check and fit the generator's weights, and run the
whole generate -> corrupt -> clean -> analyse round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parse import instant_to_utc_wall_clock, payment_succeeded
from orderlens.operators import analytics, cleaning, faults, generation, lookalike, weights
from orderlens.plans.orders import cleaned_feed
from orderlens.schema import RAW_SCHEMA, TEXT_IDS
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.tables import fresh_dir, materialize, output_dir, read_table

# Generated orders per catalog row when no size is given.
ORDERS_PER_PRODUCT = 10


def generated(spark: SparkSession, tables: str, n: int | None = None, start_id: int = 1, seed: int = 1234) -> DataFrame:
    """Generate orders into a fresh stored table and return it."""
    catalog = read_table(spark, tables, "catalog")
    draws = read_table(spark, tables, "draw_weights")
    n = n if n is not None else ORDERS_PER_PRODUCT * catalog.count()
    path = fresh_dir(spark, "generated") + "/orders"
    generation.generate_orders(spark, catalog, draws, n, start_id, seed).write.parquet(path)
    return spark.read.parquet(path)


def generate_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded orders drawn from the catalog and the weight table (ten per
    catalog row), also appended as headed CSV to the job's output folder."""
    orders = generated(spark, tables)
    write_csv(orders, f"{output_dir(spark, 'generate_orders')}/orders_csv", mode="append")
    return orders


def generate_lookalike_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Synthetic orders with the trends of the cleaned feed but none of its
    customers or payments, also written as headed CSV."""
    real = materialize(cleaned_feed(spark, tables), "lookalike-source")
    orders = materialize(lookalike.generate_lookalikes(real), "lookalikes")
    write_csv(orders, f"{output_dir(spark, 'generate_lookalike_orders')}/orders_csv")
    return orders


def weight_fit_check(spark: SparkSession, tables: str) -> DataFrame:
    """How closely the generator's stored output follows the weights."""
    orders = read_table(spark, tables, "web_orders")
    return weights.weight_fit(
        orders, read_table(spark, tables, "draw_weights"), instant_to_utc_wall_clock("datetime"), ~F.col("payment_txn_success")
    )


def fit_draw_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Weights estimated from the cleaned real orders."""
    return weights.fit_weights(cleaned_feed(spark, tables), F.col("datetime"))


def corrupted(spark: SparkSession, orders: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Text form of ``orders`` staged with row ids, then the five fault
    passes; returns (corrupted text rows, dirty counts per pass)."""
    staged_path = fresh_dir(spark, "corrupt_staging") + "/rows"
    faults.text_form(orders).withColumn(faults.ROW_ID, F.monotonically_increasing_id()).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    return faults.corrupt(spark, staged, staged.count(), seed)


def corrupt_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Inject the five kinds of faults into the generator's stored output;
    write the result as one headed CSV folder (replacing earlier output)
    and the dirty-row counts as JSON; return the rows read back."""
    out = output_dir(spark, "corrupt_orders")
    rows, counts = corrupted(spark, read_table(spark, tables, "web_orders"))
    write_csv(rows, f"{out}/orders_csv", mode="overwrite")
    counts.write.mode("overwrite").json(f"{out}/dirty_counts")
    return read_csv(spark, f"{out}/orders_csv", RAW_SCHEMA)


def trend_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Generate orders, corrupt them, write and read CSV, clean them with
    text ids, and test every planted weight against the cleaned result:
    ``recovered`` when the observed count is within five standard errors, or
    equals a certain one. Injected values don't count as draws, and values of
    which nothing was seen are not recovered.
    The sales questions are answered on the same cleaned result, as for a real feed."""
    orders = generated(spark, tables)
    rows, _ = corrupted(spark, orders)
    path = fresh_dir(spark, "trend_round_trip") + "/orders_csv"
    write_csv(rows, path)
    clean = materialize(cleaning.clean_orders(read_csv(spark, path, RAW_SCHEMA), TEXT_IDS), "trend-orders")
    analytics.sales_answers(clean).write.mode("overwrite").parquet(f"{output_dir(spark, 'trend_round_trip')}/answers")
    fit = weights.weight_fit(clean, read_table(spark, tables, "draw_weights"), F.col("datetime"), ~payment_succeeded("payment_txn_success"), known_only=True)
    return fit.withColumn("recovered", F.coalesce(F.abs("z") < 5, (F.col("observed") > 0) & (F.col("observed") == F.col("expected"))))
