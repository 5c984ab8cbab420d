"""Quarantine: split a raw feed into cleaned orders and rejected raw rows.

Each rejected row keeps its raw columns and gets the reason it was dropped:
``incomplete`` (a required value is missing after typing, with the columns
at fault), ``duplicate_order`` (another row won its order id) or
``duplicate_payment`` (another row won its payment id). Quarantined plus
cleaned rows always add up to the input.

Exact copies must be told apart, so rows get an id in a staged copy of the
feed written to shared storage; the id then stays fixed if a task is rerun.
Losers are found on ids and keys alone. Only the rows of repeated order ids are
compared whole, by an aggregation (``min`` of a sort key, combined on the map
side); of those left, each order id is unique, so the smallest wins a payment id.
The losers are stored, and whole rows are joined once, with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.parse import typed_columns
from orderlens.operators.cleaning import conform_columns, required_of, survivor_columns
from orderlens.schema import DEDUP_KEYS, FEED_COLUMNS, NUMERIC_IDS
from orderlens.sources.tables import materialize

ROW_ID = "_row_id"


def _sort_key(columns: list[str], key: str) -> Column:
    """Struct that orders rows of one key like ``survivor_order`` (NULLs
    last), with the row id as the final tie-break."""
    parts = []
    for name in survivor_columns(columns, key):
        parts += [F.col(f"t.{name}").isNull(), F.col(f"t.{name}")]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)], ROW_ID)


def _order_losers(complete: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The ids of rows whose ``key`` another row won."""
    repeated = materialize(complete.groupBy(F.col(f"t.{key}").alias("_key")).count().where("count > 1").select("_key"), "repeated-orders")
    contenders = complete.join(repeated, F.col(f"t.{key}") == F.col("_key"), "left_semi")
    best = contenders.groupBy(F.col(f"t.{key}").alias("_key")).agg(F.min(_sort_key(columns, key)).alias("_best"))
    winners = materialize(best.select(F.col(f"_best.{ROW_ID}").alias(ROW_ID)), "order-winners")
    return contenders.select(ROW_ID).join(winners, ROW_ID, "left_anti")


def _payment_losers(rows: DataFrame, order: str, payment: str) -> DataFrame:
    """The ids of rows whose ``payment`` a smaller ``order`` holds too."""
    first = rows.groupBy(payment).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return rows.join(materialize(first.drop("_rows"), "payment-winners"), payment).where(F.col(order) > F.col("_first")).select(ROW_ID)


def split_feed(spark: SparkSession, feed: DataFrame, staging_path: str, schema: StructType = NUMERIC_IDS) -> tuple[DataFrame, DataFrame]:
    """Return (cleaned orders, quarantined raw rows with reason and
    bad_columns). ``staging_path`` receives the feed with row ids."""
    # Rows are typed once, while staging; later branches read plain columns.
    conform_columns(feed, FEED_COLUMNS).withColumn(ROW_ID, F.monotonically_increasing_id()).withColumn(
        "t", F.struct(*typed_columns(schema))
    ).write.mode("overwrite").parquet(staging_path)
    typed = spark.read.parquet(staging_path)

    required = required_of(schema)
    missing = F.array_compact(F.array(*[F.when(F.col(f"t.{c}").isNull(), F.lit(c)) for c in required]))
    typed = typed.withColumn("bad_columns", missing)
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(f"t.{c}").isNotNull()

    order, payment = DEDUP_KEYS
    losers = materialize(_order_losers(typed.where(complete), order, schema.names), "order-losers")
    left = typed.where(complete).select(ROW_ID, f"t.{order}", f"t.{payment}").join(losers, ROW_ID, "left_anti")
    reasons = losers.withColumn("lost", F.lit("duplicate_order")).unionByName(_payment_losers(left, order, payment).withColumn("lost", F.lit("duplicate_payment")))
    reasons = materialize(reasons, "lost-rows")
    kept = typed.where(complete).join(reasons, ROW_ID, "left_anti").select("t.*")
    held = typed.join(reasons, ROW_ID, "left").withColumn("reason", F.when(~complete, "incomplete").otherwise(F.col("lost"))).where("reason IS NOT NULL")
    return kept, held.select(*FEED_COLUMNS, "reason", "bad_columns")
