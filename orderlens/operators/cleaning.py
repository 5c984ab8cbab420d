"""Cleaning: raw text orders to a typed, complete, key-unique table.

The cleaner conforms the columns by name, types every column (bad text
becomes NULL), drops rows missing a required value, then keeps one row per
order id and, of those, one row per payment id. The survivor of a key is the
row with the smallest other key, then the smallest remaining columns in
schema order (ascending, NULLs last), so the result never depends on how the
input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.parse import blank_to_null, instant_to_utc_wall_clock, typed_columns
from orderlens.schema import (
    BUSINESS_COLUMNS,
    DEDUP_KEYS,
    MONEY,
    NUMERIC_IDS,
    OPTIONAL_COLUMNS,
    TEXT_IDS,
)


def conform_columns(df: DataFrame, names: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Select ``names`` in order: reorders by name, drops extra columns and
    fails with an AnalysisException when one is missing."""
    return df.select(*names)


def type_columns(df: DataFrame, schema: StructType = NUMERIC_IDS) -> DataFrame:
    """Type every raw text column of ``schema`` in one projection."""
    return df.select(*typed_columns(schema))


def required_of(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in OPTIONAL_COLUMNS]


def is_complete(df: DataFrame, required: Sequence[str]) -> Column:
    """True when no required column is NULL (or NaN, for floating types)."""
    cond = F.lit(True)
    for c in required:
        present = F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() in ("float", "double"):
            present = present & ~F.isnan(c)
        cond = cond & present
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop a row when any required column is NULL (or NaN).

    Written as a conjunction of IS NOT NULL tests rather than ``na.drop``:
    the optimizer reads those as simple constraints, while the opaque
    at-least-n-non-nulls test over sixteen parsed expressions makes its
    constraint propagation take seconds per query.
    """
    return df.where(is_complete(df, required))


def survivor_columns(columns: Sequence[str], key: str, keys: Sequence[str] = DEDUP_KEYS) -> list[str]:
    """Columns that pick the survivor among rows sharing ``key``: the other
    dedup keys first, then the remaining columns in schema order."""
    first = [k for k in keys if k != key and k in columns]
    return first + [c for c in columns if c != key and c not in first]


def survivor_order(columns: Sequence[str], key: str, keys: Sequence[str] = DEDUP_KEYS) -> list[Column]:
    """``survivor_columns`` ascending with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in survivor_columns(columns, key, keys)]


def keep_first(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``key`` under ``order``.

    Written as ``row_number() = 1`` so the optimizer plans a partial group
    limit before the shuffle: a key repeated on many rows is reduced to one
    row per map task before it is exchanged.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Apply ``keep_first`` for each key in turn; ``keys=()`` keeps duplicates."""
    for key in keys:
        df = keep_first(df, key, survivor_order(df.columns, key, keys))
    return df


def clean_orders(raw: DataFrame, schema: StructType = NUMERIC_IDS, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Raw text orders -> typed, complete rows with unique ``keys``."""
    typed = type_columns(conform_columns(raw, schema.names), schema)
    return deduplicate(drop_incomplete(typed, required_of(schema)), keys)


def complete_rows(raw: DataFrame, schema: StructType = NUMERIC_IDS) -> DataFrame:
    """Typed rows with every required value, before deduplication.

    Each row is typed as one struct and taken apart again. A plain projection
    would be merged into the filter above it, which then reads every text twice.
    """
    row = F.struct(*typed_columns(schema))
    typed = conform_columns(raw, schema.names).select(F.inline(F.array(row)))
    return drop_incomplete(typed, required_of(schema))


def stage_counts(raw: DataFrame, schema: StructType = NUMERIC_IDS) -> DataFrame:
    """Rows entering the cleaner and left after each stage: input, complete,
    unique_order, unique_payment, with the rows each stage dropped.

    One row per order id survives the first pass, so that stage's count is
    the number of distinct order ids among complete rows; the first three
    counts come from one aggregation and the last from the cleaned table.
    """
    typed = type_columns(conform_columns(raw, schema.names), schema)
    complete = is_complete(typed, required_of(schema))
    head = typed.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(complete).alias("complete"),
        F.count_distinct(F.when(complete, F.col(DEDUP_KEYS[0]))).alias("unique_order"),
    )
    kept = clean_orders(raw, schema).agg(F.count(F.lit(1))).scalar()
    wide = head.withColumn("unique_payment", kept)
    stages = ["input", "complete", "unique_order", "unique_payment"]
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("stage"),
                F.col(s).alias("rows"),
                (F.col(stages[i - 1]) - F.col(s) if i else F.lit(0).cast("bigint")).alias("dropped"),
            )
            for i, s in enumerate(stages)
        ]
    )
    return wide.select(F.inline(rows))


def generated_typing(df: DataFrame) -> DataFrame:
    """Type the generator's output for the text-id cleaner: qty to int
    (NULL out of range), the double price to cents rounded half up, the
    instant to its UTC wall clock, the outcome to 'true'/'false', and the
    empty string to NULL in every text column."""
    out = []
    for f in TEXT_IDS.fields:
        c = F.col(f.name)
        src_type = df.schema[f.name].dataType.typeName()
        if f.name == "qty":
            c = c.try_cast("int")
        elif f.name == "price":
            c = c.try_cast(MONEY)
        elif f.name == "datetime":
            c = instant_to_utc_wall_clock(c) if src_type == "timestamp" else c.try_cast("timestamp_ntz")
        elif f.name == "payment_txn_success":
            c = blank_to_null(F.lower(c.cast("string")))
        elif src_type == "string":
            c = blank_to_null(c)
        else:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def clean_generated_orders(generated: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Clean the generator's typed output, keeping ids as text."""
    typed = generated_typing(conform_columns(generated, TEXT_IDS.names))
    return deduplicate(drop_incomplete(typed, required_of(TEXT_IDS)), keys)
