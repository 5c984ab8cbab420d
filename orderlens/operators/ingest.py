"""Loading delivered order files into the raw table, each exactly once.

Below one root folder, ``raw`` holds the rows, in a folder for each load,
``ledger`` the files that are in, and ``rejected`` those that can't be loaded.
A load writes its rows first and its ledger entries last. Rows without ledger
entries, left by a load that was stopped, are never read, and their files are
loaded again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.schema import BUSINESS_COLUMNS, FEED_SCHEMA
from orderlens.sources.tables import materialize

LEDGER = "file_name string, delivered_at timestamp_ntz, load string"
REJECTED = "file_name string, reason string, missing_columns array<string>"


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The loaded files, each once."""
    return _stored(spark, f"{root}/ledger", LEDGER)


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """The files that were not loaded, each once, and why."""
    return _stored(spark, f"{root}/rejected", REJECTED)


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all loaded files."""
    rows = _stored(spark, f"{root}/raw", StructType([*FEED_SCHEMA.fields]).add("load", "string"))
    return rows.join(ledger(spark, root).select("load").distinct(), "load", "left_semi").select(*FEED_SCHEMA.names)


def _missing() -> Column:
    """Business columns that a file's header lacks; all without a header."""
    wanted = F.array(*map(F.lit, BUSINESS_COLUMNS))
    return F.coalesce(F.array_except(wanted, "header"), wanted)


def load_next(manifest: DataFrame, feed: DataFrame, root: str, max_files: int | None = None) -> int:
    """Load the waiting files, or the next ``max_files`` in the order of delivery,
    then of name, in one pass over the feed; returns how many there were."""
    fit = manifest.where(F.size(_missing()) == 0).groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    waiting = fit.join(ledger(feed.sparkSession, root), "file_name", "left_anti")
    if max_files is not None:
        waiting = waiting.orderBy("delivered_at", "file_name").limit(max_files)
    files = materialize(waiting, "files-to-load")
    count = files.count()
    if count:
        load = f"run-{uuid.uuid4().hex}"
        rows = feed.join(files, F.col("src_file") == F.col("file_name"), "left_semi")
        rows.select(*FEED_SCHEMA.names).write.parquet(f"{root}/raw/load={load}")
        files.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return count


def report_rejected(manifest: DataFrame, feed: DataFrame, root: str) -> None:
    """Add files that lack columns or aren't in the manifest to ``rejected``."""
    unfit = manifest.where(F.size(_missing()) > 0).select("file_name", F.lit("missing columns").alias("reason"), _missing().alias("missing_columns"))
    delivered = feed.select(F.col("src_file").alias("file_name")).distinct()
    unlisted = delivered.join(manifest, "file_name", "left_anti").select("file_name", F.lit("not in the manifest"), F.array().cast("array<string>"))
    known = rejected(feed.sparkSession, root)
    new = unfit.dropDuplicates(["file_name"]).union(unlisted).join(known, "file_name", "left_anti")
    new.coalesce(1).write.mode("append").parquet(f"{root}/rejected")


def ingest(manifest: DataFrame, feed: DataFrame, root: str, files_per_load: int | None = None) -> DataFrame:
    """Load every listed file with a complete header that isn't in yet, report
    the others, and return the raw table."""
    while load_next(manifest, feed, root, files_per_load):
        pass
    report_rejected(manifest, feed, root)
    return raw_table(feed.sparkSession, root)
