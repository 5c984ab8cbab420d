"""Working out the column types of a text table from its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parse import to_wall_clock
from orderlens.schema import BUSINESS_COLUMNS

KINDS = ("bigint", "double", "timestamp", "boolean", "string")


def _readers(text: Column) -> dict[str, Column]:
    """Kind -> the trimmed cell read as that kind, NULL if it isn't one."""
    return {
        "bigint": F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint")),
        "double": F.when(text.rlike(r"^[+-]?[0-9]+([.][0-9]+)?\z"), text.try_cast("double")),
        "timestamp": to_wall_clock(text),
        "boolean": F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true"),
    }


def kind_of(c: Column) -> Column:
    """The first kind that a cell fits; NULL for NULL and the empty string."""
    kind = F.lit("string")
    for name, read in reversed(_readers(F.trim(c)).items()):
        kind = F.when(read.isNotNull(), F.lit(name)).otherwise(kind)
    return F.when(c != "", kind)


def infer_types(rows: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Per column: cells with a value, how many are of each kind, the type that
    holds all of them (``strict_type``) and that of most (``likely_type``)."""
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), kind_of(F.col(c)).alias("kind")) for c in columns]))
    counts = rows.select(cells).groupBy("column_name").agg(
        F.count("kind").alias("cells"), *[F.count_if(F.col("kind") == k).alias(f"{k}s") for k in KINDS]
    )
    n = {k: F.col(f"{k}s") for k in KINDS}
    strict, likely = F.lit("string"), F.lit("string")
    strict = F.when(n["bigint"] + n["double"] == F.col("cells"), F.lit("double")).otherwise(strict)
    for k in KINDS:
        strict = F.when(n[k] == F.col("cells"), F.lit(k)).otherwise(strict)
        likely = F.when(n[k] > F.greatest(*[n[o] for o in KINDS if o != k]), F.lit(k)).otherwise(likely)
    none = F.col("cells") == 0
    return counts.select(
        "*", F.when(none, "string").otherwise(strict).alias("strict_type"), F.when(none, "string").otherwise(likely).alias("likely_type")
    )


def apply_types(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns read as the named kinds; other columns stay."""
    return rows.select(*[_readers(F.trim(c)).get(types.get(c), F.col(c)).alias(c) for c in rows.columns])
