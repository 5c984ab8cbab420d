"""Headed CSV folders: reading raw feeds and writing order tables.

Options are explicit so text survives a round trip: quotes are escaped by
doubling, leading and trailing spaces are kept, NULL is written as an
unquoted empty field and the empty string as ``""``. On reading, the
null marker is a character that never occurs in text, so an unquoted empty
field is NULL while ``""`` stays the empty string. Text may hold line breaks of
any kind. Reading checks each file's header against the schema (``enforceSchema=False``), so a file whose columns are in another
order fails instead of silently swapping values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.schema import RAW_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder with ``schema``; fails when a file's
    header names differ from the schema. With the default all-text schema
    every column stays a string.

    A task then reads whole files, as only that tells a line break in quotes from
    the end of a row. For a few huge files without such breaks, turn
    ``multi_line`` off: they are divided among tasks."""
    reader = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").option("mode", "FAILFAST")
    reader = reader.option("multiLine", str(multi_line).lower())
    return reader.schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder. ``mode='overwrite'`` replaces
    earlier output, ``'append'`` adds part files. ``single_file`` funnels
    the output through one task; leave it off for large tables."""
    if single_file:
        df = df.repartition(1)
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
