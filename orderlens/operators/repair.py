"""Undoing known faults of raw order lines from what other rows and tables tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parse import to_wall_clock
from orderlens.functions.predicates import CURRENCY_PREFIX, PLACEHOLDER
from orderlens.schema import BUSINESS_COLUMNS
from orderlens.sources.tables import materialize

# Years that stand for a lost one in order times.
LOST_YEARS = (1960, 1990)
# Lines without need of a looked-up value are spread over this many keys.
SPREAD = 4096


def is_missing(c: Column) -> Column:
    return c.isNull() | c.isin("", PLACEHOLDER)


def only_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, found) for keys that have exactly one ``value``."""
    groups = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
    return groups.agg(F.min(value).cast("string").alias("found"), F.max(value).cast("string").alias("_last")).where("found = _last").drop("_last")


def usual_names(feed: DataFrame) -> DataFrame:
    """(key, found): the name on most of a customer's lines, ties to the
    smallest, for customers with a line that lacks it."""
    named = F.when(~is_missing(F.col("customer_name")), F.col("customer_name")).alias("name")
    counts = feed.where(~is_missing(F.col("customer_id"))).groupBy(F.col("customer_id").alias("key"), named).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name"))).alias("best")
    return counts.groupBy("key").agg(best, F.bool_or(F.col("name").isNull()).alias("lacking")).where("lacking AND best IS NOT NULL").select("key", F.col("best.name").alias("found"))


def _fill(feed: DataFrame, column: str, key: str, lookup: DataFrame) -> DataFrame:
    """Add ``_column``: the cell, or what ``lookup`` has for ``key`` where the
    cell is missing. Lines with a cell match nothing; a second key spreads them,
    as they would otherwise meet in one task. The lookup is stored, so a key on
    many lines can be split."""
    lookup = materialize(lookup, f"repair-{column}").select(F.col("key").alias("_key"), "found", F.lit(-1).alias("_part"))
    needs = is_missing(F.col(column)) & F.col(key).isNotNull()
    part = F.when(needs, F.lit(-1)).otherwise(F.pmod(F.xxhash64(*BUSINESS_COLUMNS), F.lit(SPREAD)).cast("int"))
    keyed = feed.withColumn("_k", F.when(needs, F.col(key)).otherwise("")).withColumn("_p", part)
    joined = keyed.join(lookup, (F.col("_k") == F.col("_key")) & (F.col("_p") == F.col("_part")), "left")
    return joined.withColumn(f"_{column}", F.coalesce("found", column)).drop("_k", "_p", "_key", "_part", "found")


def restored_year(c: Column, delivered: Column) -> Column:
    """Order time text whose year was lost: the latest year in which the date
    exists and the time isn't after the delivery. 29 February is at most eight
    years back. Other text stays."""
    def dated(year: Column) -> Column:
        return F.concat(F.lpad(year.cast("string"), 4, "0"), F.substring(c, 5, 1_000_000))

    last = F.year(delivered)
    fits = F.filter(F.sequence(last, last - 8, F.lit(-1)), lambda y: F.coalesce(to_wall_clock(dated(y)) <= delivered, F.lit(False)))
    return F.when(F.year(to_wall_clock(c)).between(*LOST_YEARS), F.coalesce(dated(F.get(fits, F.lit(0))), c)).otherwise(c)


def repair_feed(feed: DataFrame, catalog: DataFrame, weights: DataFrame) -> DataFrame:
    """Every line of the feed with missing product ids, countries and customer
    names looked up, '$' taken off prices and lost years restored, plus
    ``repaired_columns``. Lookups use the cells as delivered."""
    cities = weights.where("draw = 'city'")
    out = _fill(feed, "product_id", "product_name", only_value(catalog, "product_name", "product_id"))
    out = _fill(out, "country", "city", only_value(cities, "value", "given"))
    out = _fill(out, "customer_name", "customer_id", usual_names(feed))
    price, at = F.col("price"), F.col("datetime")
    out = out.withColumn("_price", F.when(price.startswith(CURRENCY_PREFIX), F.substring(price, 2, 1_000_000)).otherwise(price))
    out = out.withColumn("_datetime", restored_year(at, F.col("loaded_at")))
    new = {c: F.col(f"_{c}") for c in BUSINESS_COLUMNS if f"_{c}" in out.columns}
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(v), F.lit(c)) for c, v in new.items()]))
    return out.select(*[new.get(c, F.col(c)).alias(c) for c in feed.columns], changed.alias("repaired_columns"))
