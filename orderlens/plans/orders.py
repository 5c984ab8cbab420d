"""Cleaning jobs over the raw order feed and the generator's output.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that must leave a table behind write it below the session's
shared checkpoint folder and return what they wrote, read back, so later
steps start from the stored table instead of recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.predicates import any_dirty
from orderlens.operators import cleaning, inference, profiling, quarantine, repair, spellings, star
from orderlens.schema import BUSINESS_COLUMNS, DEDUP_KEYS, NUMERIC_IDS
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.tables import materialize, output_dir, read_table


def cleaned_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned order feed (not written)."""
    return cleaning.clean_orders(read_table(spark, tables, "order_feed"), NUMERIC_IDS)


def write_profile(profile: DataFrame, path: str) -> None:
    """Write a value-count profile as JSON lines, one folder per column, so
    the layout on disk reads column -> value -> count."""
    profile.write.mode("overwrite").partitionBy("column_name").json(path)


def clean_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw order feed, write the typed table (replacing earlier
    output) and its value-count profile as JSON, and return the table."""
    out = output_dir(spark, "clean_orders")
    cleaning.clean_orders(read_table(spark, tables, "order_feed"), NUMERIC_IDS).write.mode("overwrite").parquet(
        f"{out}/orders"
    )
    result = spark.read.parquet(f"{out}/orders")
    write_profile(profiling.value_counts(result), f"{out}/profile")
    return result


def clean_generated_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the generator's typed output (text customer and payment ids),
    write the table, replacing earlier output, and return it."""
    out = output_dir(spark, "clean_generated_orders")
    cleaning.clean_generated_orders(read_table(spark, tables, "web_orders")).write.mode("overwrite").parquet(
        f"{out}/orders"
    )
    return spark.read.parquet(f"{out}/orders")


def clean_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows entering the cleaner and left after each stage."""
    return cleaning.stage_counts(read_table(spark, tables, "order_feed"), NUMERIC_IDS)


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Split the feed into cleaned orders and quarantined raw rows with the
    reason each was dropped; write both tables and return the quarantine."""
    out = output_dir(spark, "quarantine_bad_rows")
    kept, held = quarantine.split_feed(spark, read_table(spark, tables, "order_feed"), f"{out}/staged")
    kept.write.mode("overwrite").parquet(f"{out}/orders")
    held.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Order and payment ids on more than one typed complete row."""
    return profiling.duplicate_keys(cleaning.complete_rows(read_table(spark, tables, "order_feed")), DEDUP_KEYS)


def duplicate_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Whether rows sharing an order or payment id are copies or differ."""
    complete = materialize(cleaning.complete_rows(read_table(spark, tables, "order_feed")), "complete-orders")
    return profiling.duplicate_analysis(complete, DEDUP_KEYS)


def profile_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Value counts of every column of the cleaned orders, written as JSON
    with a report of ids seen more than once; returns the sorted profile."""
    out = output_dir(spark, "profile_orders")
    profile = profiling.value_counts(cleaned_feed(spark, tables))
    write_profile(profile, f"{out}/profile")
    stored = spark.read.json(f"{out}/profile", schema="column_position int, value string, count bigint, column_name string")
    stored.where(F.col("column_name").isin(*DEDUP_KEYS) & (F.col("count") > 1)).write.mode("overwrite").json(
        f"{out}/repeated_ids"
    )
    return profiling.sorted_profile(stored.select("column_position", "column_name", "value", "count"))


def distinct_values(spark: SparkSession, tables: str) -> DataFrame:
    """Domains of the low-cardinality columns of the cleaned orders."""
    return profiling.distinct_values(cleaned_feed(spark, tables))


def flag_dirty_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row with a flag for placeholders, blanks and '$' values."""
    return profiling.flag_dirty_rows(read_table(spark, tables, "order_feed"))


def column_fault_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw column: missing, placeholder, '$'-prefixed and untypable cells."""
    return profiling.column_fault_counts(read_table(spark, tables, "order_feed"), NUMERIC_IDS)


def preview_orders(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The n cleaned orders with the smallest order ids, all columns."""
    return cleaned_feed(spark, tables).orderBy("order_id").limit(n)


def infer_feed_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Work out each feed column's type from its values alone, then load the
    feed from headed CSV with those types; returns the types found."""
    out = output_dir(spark, "infer_feed_schema")
    feed = read_table(spark, tables, "order_feed").select(*BUSINESS_COLUMNS)
    found = materialize(inference.infer_types(feed), "feed-types")
    write_csv(feed, f"{out}/orders_csv")
    types = {r.column_name: r.strict_type for r in found.collect()}
    inference.apply_types(read_csv(spark, f"{out}/orders_csv"), types).write.mode("overwrite").parquet(f"{out}/orders")
    return found


def repair_feed_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Repair the feed's known faults and write it as an ``order_feed`` table
    that every order job can read, with the dirty rows before and after."""
    out = output_dir(spark, "repair_feed_orders")
    feed, catalog, weights = (read_table(spark, tables, t) for t in ("order_feed", "catalog", "draw_weights"))
    repair.repair_feed(feed, catalog, weights).write.mode("overwrite").parquet(f"{out}/order_feed.parquet")
    repaired = read_table(spark, out, "order_feed")
    dirty = F.count_if(any_dirty(BUSINESS_COLUMNS)).alias("dirty_rows")
    counts = [df.agg(dirty).select(F.lit(stage).alias("stage"), "dirty_rows") for stage, df in (("before", feed), ("after", repaired))]
    counts[0].unionByName(counts[1]).write.mode("overwrite").json(f"{out}/dirty_counts")
    return repaired


def publish_report_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned orders as a fact table and five dimension tables for
    report tools; returns the written tables joined again."""
    out = output_dir(spark, "publish_report_tables")
    orders = materialize(cleaned_feed(spark, tables), "report-orders")
    star.write_star(orders, out)
    return star.read_star(orders, out)


def unify_order_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned orders with one spelling of each name, place and category."""
    return spellings.unify_spellings(materialize(cleaned_feed(spark, tables), "spelt-orders"))
