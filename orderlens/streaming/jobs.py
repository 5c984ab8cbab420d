"""Streaming jobs over a folder where delivered order files arrive.

Every job reads the folder with Structured Streaming and keeps its progress
in a checkpoint, so a stopped job resumes where it stopped; run with an
``availableNow`` trigger it processes everything present and ends. Results
are read from the job's stored changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parse import payment_succeeded, truncated_clock
from orderlens.functions.predicates import any_dirty
from orderlens.operators.analytics import top_ranked
from orderlens.schema import BUSINESS_COLUMNS, FEED_SCHEMA
from orderlens.streaming.incremental import AggregateView, clean_table, run_clean_pipeline, sales_measures
from orderlens.streaming.state import append, read

SALES = "orders bigint, units bigint, revenue decimal(28,2)"


# Bytes of arrived files that one batch takes in.
BATCH_BYTES = 1 << 30


def feed_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The arriving feed files as a stream, oldest files first. A batch takes in
    files up to ``batch_bytes``, however many these are: a batch's fixed cost is
    that of many small files, so a backlog of them must not go one by one."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def _run(stream: DataFrame, checkpoint: str, on_batch) -> None:
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_cleaning(spark: SparkSession, source: str, job_dir: str, views=(), batch_bytes: int = BATCH_BYTES) -> str:
    """Keep the cleaned table (and ``views``) current as files arrive; returns
    the folder that holds them."""
    state = f"{job_dir}/state"
    _run(feed_stream(spark, source, batch_bytes), f"{job_dir}/checkpoint", run_clean_pipeline(state, list(views)))
    return state


def stream_clean_orders(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The cleaned table after all arrived files; equals a batch clean."""
    return clean_table(spark, run_cleaning(spark, source, job_dir, (), batch_bytes))


def hourly_view() -> AggregateView:
    return AggregateView(
        "hourly_sales",
        {"country": F.col("country"), "window_start": truncated_clock("datetime", hour=True)},
        sales_measures(),
        f"country string, window_start timestamp_ntz, {SALES}",
        "orders",
    )


def stream_hourly_sales(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Orders, units and revenue per country and hour, late lines included."""
    view = hourly_view()
    state = run_cleaning(spark, source, job_dir, [view], batch_bytes)
    return view.totals(spark, state)


def failures_view() -> AggregateView:
    outcome = payment_succeeded("payment_txn_success")
    return AggregateView(
        "daily_failures",
        {
            "payment_type": F.col("payment_type"),
            "window_start": truncated_clock("datetime", hour=False),
            "_known": outcome.isNotNull(),
        },
        {"payments": F.lit(1).cast("bigint"), "failures": F.when(~outcome, 1).otherwise(0).cast("bigint")},
        "payment_type string, window_start timestamp_ntz, _known boolean, payments bigint, failures bigint",
        "payments",
    )


def stream_payment_failure_rate(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Daily payments, failures and failure rate per payment type."""
    view = failures_view()
    state = run_cleaning(spark, source, job_dir, [view], batch_bytes)
    daily = view.totals(spark, state).where("_known")
    return daily.select(
        "payment_type", "window_start", "payments", "failures", (F.col("failures") / F.col("payments")).alias("failure_rate")
    )


def monthly_view() -> AggregateView:
    return AggregateView(
        "monthly_category_sales",
        {"year": F.year("datetime"), "month": F.month("datetime"), "product_category": F.col("product_category")},
        sales_measures(),
        f"year int, month int, product_category string, {SALES}",
        "orders",
    )


def incremental_monthly_category_sales(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Monthly units, orders and revenue per category, corrected for late
    lines and for rows that replace earlier winners."""
    view = monthly_view()
    state = run_cleaning(spark, source, job_dir, [view], batch_bytes)
    out = view.totals(spark, state)
    return out.select("year", "month", "product_category", "units", "orders", "revenue")


def country_category_view() -> AggregateView:
    return AggregateView(
        "country_category_sales",
        {"country": F.col("country"), "product_category": F.col("product_category")},
        sales_measures(),
        f"country string, product_category string, {SALES}",
        "orders",
    )


def stream_top_category_by_country(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Top-selling categories per country from the maintained totals."""
    view = country_category_view()
    state = run_cleaning(spark, source, job_dir, [view], batch_bytes)
    totals = view.totals(spark, state)
    top = top_ranked(totals, ["country"], "units", 1)
    return top.select("country", "product_category", "units", "orders", "revenue", "rank")


def dirty_rate_by_file(spark: SparkSession, source: str, job_dir: str, batch_bytes: int = BATCH_BYTES, alert_above: float = 0.05) -> DataFrame:
    """Share of dirty raw rows per file. Each batch adds the counts of its own
    rows; a replayed batch repeats its counts, which are summed once."""
    path = f"{job_dir}/state/counts_by_file"
    feed = feed_stream(spark, source, batch_bytes)

    def counts(rows: DataFrame) -> DataFrame:
        dirty = F.count_if(any_dirty(BUSINESS_COLUMNS))
        return rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), dirty.alias("dirty_rows"))

    _run(feed, f"{job_dir}/checkpoint", lambda rows, batch_id: append(counts(rows), path, batch_id))
    seen = read(spark, path, counts(feed).schema).distinct()
    out = seen.groupBy("src_file").agg(F.sum("rows").alias("rows"), F.sum("dirty_rows").alias("dirty_rows"))
    rate = (F.col("dirty_rows") / F.col("rows")).cast("double")
    return out.select("src_file", "rows", "dirty_rows", rate.alias("dirty_rate"), (rate > alert_above).alias("alert"))


def by_run(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cleaned table ``after`` a restart with ``run``: 1 for rows that were
    in it ``before``, when the job had stopped, and 2 for rows that came since."""
    rows = before.withColumn("run", F.lit(1)).unionByName(after.withColumn("run", F.lit(2)))
    each = rows.groupBy(*after.columns).agg(F.min("run").alias("run"), F.max("run").alias("last"))
    return each.where("last = 2").drop("last")
