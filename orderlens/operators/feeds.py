"""Checks of delivered order files: the manifest, resends and lateness.

A raw feed row carries the file it came in (``src_file``) and that file's
delivery time (``loaded_at``). The manifest (``feed_files``) lists each
delivered file with its header and declared line count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parse import to_wall_clock
from orderlens.schema import BUSINESS_COLUMNS


def _names_array(names: Sequence[str]):
    return F.array(*[F.lit(n) for n in names])


def validate_files(manifest: DataFrame, feed: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """One row per file named in the manifest or the feed: listed, actual
    and declared rows, missing and extra header columns, whether the header
    is reordered, and a status ('unlisted', 'missing_columns', 'empty',
    'count_unknown', 'count_mismatch' or 'ok', first that applies)."""
    expected = _names_array(columns)
    actual = feed.groupBy(F.col("src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("actual_rows"))
    listed = manifest.select("file_name", "header", "declared_rows", F.lit(True).alias("_listed"))
    both = listed.join(actual, on="file_name", how="full_outer")
    header = F.col("header")
    missing = F.when(header.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(expected, lambda x: ~F.array_contains(header, x))
    )
    extra = F.when(header.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(header, lambda x: ~F.array_contains(expected, x))
    )
    known = F.filter(header, lambda x: F.array_contains(expected, x))
    out = both.select(
        "file_name",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        F.coalesce("actual_rows", F.lit(0).cast("bigint")).alias("actual_rows"),
        "declared_rows",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        F.coalesce((F.size(missing) == 0) & header.isNotNull() & (known != expected), F.lit(False)).alias("reordered"),
    )
    status = (
        F.when(~F.col("listed"), "unlisted")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("actual_rows") == 0, "empty")
        .when(F.col("declared_rows").isNull(), "count_unknown")
        .when(F.col("declared_rows") != F.col("actual_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def row_fingerprint(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of a row that tells NULL from any value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.xxhash64(F.lit(seed), *parts)


def repeated_deliveries(feed: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Files whose multiset of rows equals that of an earlier delivered file.

    Each file is summarised by its row count and two independent sums of
    64-bit row hashes (an order-independent multiset hash of 128 bits), in
    one aggregation. Files with equal summaries are grouped and the earliest
    (loaded_at, then name) is the original of the others.
    """
    summary = feed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("_loaded"),
        F.sum(row_fingerprint(columns, 17).cast("decimal(38,0)")).alias("_h1"),
        F.sum(row_fingerprint(columns, 91).cast("decimal(38,0)")).alias("_h2"),
    )
    # One window row per file with the same content: bounded by resends.
    w = Window.partitionBy("rows", "_h1", "_h2").orderBy("_loaded", "src_file")
    ranked = summary.select(
        "src_file", "rows", F.first("src_file").over(w).alias("original_file"), F.row_number().over(w).alias("_n")
    )
    return ranked.where(F.col("_n") > 1).select("src_file", "original_file", "rows")


def lateness_by_file(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per file: rows, rows with a readable order time, rows delivered more
    than ``late_after_days`` after their order time, and the largest delay
    in days."""
    ordered = to_wall_clock("datetime")
    delay = F.timestamp_diff("MICROSECOND", ordered, F.col("loaded_at"))
    day = 86_400_000_000
    return feed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(ordered).alias("timed_rows"),
        F.count_if(delay > F.lit(late_after_days * day)).alias("late_rows"),
        (F.max(delay) / F.lit(float(day))).cast("double").alias("max_delay_days"),
    )
