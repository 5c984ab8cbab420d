"""Reading the order tables and finding a shared place to write.

Tables are Parquet folders or files named after the table inside a base
folder that the caller passes in. Outputs go below the folder the cluster
names in ``spark.checkpoint.dir``: every executor can reach it, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(configured)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """Stable output folder of ``job`` for this application; writing to it
    again replaces the earlier output."""
    return f"{shared_dir(spark)}/orderlens/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{output_dir(spark, job)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later uses
    start from the files, which survive a lost executor."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
