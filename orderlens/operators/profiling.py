"""Profiling: value counts, domains, duplicate keys and fault counts.

Every profile is one scan and one aggregation with map-side combine; wide
"per column" results are produced by unrolling an array of structs with
``inline`` rather than by running one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType, TimestampNTZType, TimestampType

from orderlens.functions.parse import parse_as, wall_clock_text
from orderlens.functions.predicates import CURRENCY_PREFIX, PLACEHOLDER, any_dirty
from orderlens.schema import BUSINESS_COLUMNS, DEDUP_KEYS, DOMAIN_COLUMNS, NUMERIC_IDS
from orderlens.sources.tables import materialize


def as_text(df: DataFrame, column: str) -> Column:
    """A typed cell's text form: integers as digits, decimals with their
    scale, timestamps as 'yyyy-MM-dd HH:mm:ss', text unchanged, NULL kept."""
    t = df.schema[column].dataType
    c = F.col(column)
    if isinstance(t, (TimestampNTZType, TimestampType)):
        return wall_clock_text(c)
    if isinstance(t, DecimalType):
        # Decimal text keeps the type's scale: 12.5 as decimal(18,2) is '12.50'.
        return c.cast("string")
    if isinstance(t, StringType):
        return c
    return c.cast("string")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_position, column_name, value, count) for every column and
    distinct value, NULL counted as its own value. Values are text."""
    columns = list(columns or df.columns)
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"), as_text(df, c).alias("value"))
            for i, c in enumerate(columns)
        ]
    )
    long = df.select(F.inline(cells))
    return long.groupBy("column_position", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def sorted_profile(profile: DataFrame) -> DataFrame:
    """Columns in schema order, values sorted as text ('10' before '2')."""
    return profile.orderBy("column_position", F.col("value").asc_nulls_first())


def distinct_values(df: DataFrame, columns: Sequence[str] = DOMAIN_COLUMNS) -> DataFrame:
    """(column_name, value) for each distinct value of ``columns``, NULL
    included."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in columns])
    return df.select(F.inline(cells)).distinct()


def duplicate_keys(complete: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """(key_column, key_value, occurrences) for key values on more than one
    row; repeated rows count each time."""
    parts = [
        complete.groupBy(F.col(k).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(k).alias("key_column"), "key_value", "occurrences")
        for k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_analysis(complete: DataFrame, keys: Sequence[str] = DEDUP_KEYS, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """For each key value held by more than one row: rows, distinct rows and
    the other columns whose values differ among them, in schema order.

    Repeated keys are found first, from the key columns alone, and only their
    rows are compared. These are collapsed to distinct rows with their
    multiplicity, so a large group of exact copies is combined on the map side.
    A column holds several values in a group when its min and max differ, or
    when it has both NULL and non-NULL cells; this needs only plain aggregates.
    """
    columns = list(columns)
    repeated = materialize(duplicate_keys(complete, keys), "repeated-keys")
    parts = []
    for k in keys:
        others = [c for c in columns if c != k]
        aggs = [F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
        for i, c in enumerate(others):
            aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_nn{i}")]
        mine = repeated.where(F.col("key_column") == k).select("key_value")
        rows = complete.withColumn("key_value", F.col(k).cast("bigint")).join(mine, "key_value", "left_semi")
        distinct = rows.groupBy("key_value", *columns).agg(F.count(F.lit(1)).alias("_copies"))
        g = distinct.groupBy("key_value").agg(*aggs)
        differs = [
            F.when(
                (F.col(f"_mn{i}") != F.col(f"_mx{i}"))
                | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("distinct_rows"))),
                F.lit(c),
            )
            for i, c in enumerate(others)
        ]
        parts.append(
            g.select(
                F.lit(k).alias("key_column"),
                "key_value",
                "rows",
                "distinct_rows",
                F.array_compact(F.array(*differs)).alias("differing_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_dirty_rows(feed: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Every row unchanged, plus ``dirty``: any of ``columns`` equals
    'Unknown', equals '' or starts with '$' (NULL is not dirty)."""
    return feed.withColumn("dirty", any_dirty(columns))


def column_fault_counts(feed: DataFrame, schema: StructType = NUMERIC_IDS) -> DataFrame:
    """Per raw column: rows, NULLs, empty strings, 'Unknown's, '$'-prefixed
    cells and non-empty cells the cleaner cannot type (0 for text)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(f.name)
        typed = parse_as(c, f.dataType)
        untypable = F.lit(0) if isinstance(f.dataType, StringType) else F.count_if(c.isNotNull() & (c != "") & typed.isNull())
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c == "").alias(f"e{i}"),
            F.count_if(c == PLACEHOLDER).alias(f"u{i}"),
            F.count_if(c.startswith(CURRENCY_PREFIX)).alias(f"d{i}"),
            untypable.cast("bigint").alias(f"t{i}"),
        ]
    wide = feed.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"e{i}").alias("empties"),
                F.col(f"u{i}").alias("unknowns"),
                F.col(f"d{i}").alias("dollar_prefixed"),
                F.col(f"t{i}").alias("untypable"),
            )
            for i, f in enumerate(schema.fields)
        ]
    )
    return wide.select(F.inline(cells))
