"""Tables that batches of changes keep current.

Each table is a plain Parquet folder with one partition per batch, and batches
only ever add to it. A row that enters the table is stored with change 1, one
that leaves it with change -1; a row's latest change says whether it is in. A
batch replayed after a stop adds the same changes under the same batch number
once more, which alters nothing, so no file is ever rewritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType
from pyspark.sql.utils import AnalysisException

BATCH, CHANGE = "_batch", "_change"


def append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to the table at ``path``."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.partitionBy(BATCH).mode("append").parquet(path)


def read(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows added at ``path``, with their batch; only those of batches below
    ``before`` when given. Empty when nothing was added yet."""
    stored = StructType([*schema.fields]).add(BATCH, LongType())
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], stored)
    return rows if before is None else rows.where(F.col(BATCH) < before)


def read_changes(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The changes of a table whose rows have ``schema``."""
    return read(spark, path, StructType([*schema.fields]).add(CHANGE, IntegerType()), before)


def current(changes: DataFrame) -> DataFrame:
    """The rows that are in the table after these changes."""
    columns = [c for c in changes.columns if c not in (BATCH, CHANGE)]
    return changes.groupBy(*columns).agg(F.max_by(CHANGE, BATCH).alias(CHANGE)).where(F.col(CHANGE) > 0).select(*columns)


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the rows ``before`` into those ``after``. Neither
    side may repeat a row."""
    signed = after.withColumn(CHANGE, F.lit(1)).unionByName(before.withColumn(CHANGE, F.lit(-1)))
    return signed.groupBy(*before.columns).agg(F.sum(CHANGE).cast("int").alias(CHANGE)).where(F.col(CHANGE) != 0)
