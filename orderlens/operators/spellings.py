"""One common form for all spellings of the same text in a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parse import payment_succeeded
from orderlens.sources.tables import materialize

TEXT_COLUMNS = ("customer_name", "product_name", "product_category", "payment_type", "country", "city", "ecommerce_website_name", "failure_reason")


def rare_spellings(orders: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``column_name, value, form``: each value that another of the same letters, in
    upper or lower case, exceeds in orders; of equals the first in binary order
    stays. Values are counted once for all columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = orders.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.withColumn("lower", F.lower("value")), "spellings")
    best = counts.groupBy("column_name", "lower").agg(F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("best"), F.count(F.lit(1)).alias("forms"))
    several = best.where("forms > 1").select("column_name", "lower", F.col("best.value").alias("form"))
    return counts.join(several, ["column_name", "lower"]).where("value <> form").select("column_name", "value", "form")


def unify_spellings(orders: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``orders`` without spaces around the texts of ``columns`` and with their most
    frequent spelling; payment outcomes become 'true' or 'false' where they are
    recognised. NULL stays. Only values that change are looked up."""
    trimmed = orders.withColumns({c: F.trim(c) for c in columns})
    rare = materialize(rare_spellings(trimmed, columns), "rare-spellings")
    for c in columns:
        mine = rare.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("form").alias("_form"))
        trimmed = trimmed.join(mine, F.col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("_form", c)).drop("_value", "_form")
    outcome = F.coalesce(payment_succeeded("payment_txn_success").cast("string"), F.col("payment_txn_success"))
    return trimmed.withColumn("payment_txn_success", outcome).select(orders.columns)
