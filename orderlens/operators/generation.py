"""Seeded synthetic orders with planted trends, generated on the executors.

Rows start from ``spark.range`` and every column is drawn from a hash of
(seed, draw name, order id), so the same seed gives the same rows on any
number of partitions. Weighted draws come from the weight table
(``draw_weights``: draw, given, value, weight): its cumulative bounds are
stored once, and each order finds its value with a join on ``given`` plus a
range test on its hashed position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderlens.functions.hashing import uniform_hash, uniform_int
from orderlens.sources.tables import materialize

ID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

# Invented first and last names for synthetic buyers.
FIRST_NAMES = (
    "Ada", "Bram", "Cleo", "Dario", "Edda", "Faro", "Gita", "Hugo", "Ines", "Joss",
    "Kira", "Lino", "Mira", "Nico", "Orla", "Pavo", "Quin", "Rosa", "Sami", "Tova",
)
LAST_NAMES = (
    "Ashdown", "Brightwell", "Corrigan", "Dunmore", "Eastlake", "Fairley", "Greaves", "Holloway",
    "Ivers", "Jessop", "Kettering", "Lockwood", "Marlow", "Northcott", "Oakes", "Pendry",
    "Quarles", "Radcliffe", "Stanway", "Thorne",
)


def cumulative_bounds(weights: DataFrame) -> DataFrame:
    """(draw, given, value, lo, hi, total): value owns [lo, hi) of
    [0, total) within its (draw, given), values in text order."""
    part = Window.partitionBy("draw", "given")
    running = part.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = weights.select("draw", "given", "value", F.col("weight").cast("bigint").alias("weight")).distinct()
    return w.select(
        "draw",
        F.coalesce("given", F.lit("")).alias("given"),
        "value",
        (F.sum("weight").over(running) - F.col("weight")).alias("lo"),
        F.sum("weight").over(running).alias("hi"),
        F.sum("weight").over(part).alias("total"),
    )


def country_given_category(weights: DataFrame) -> DataFrame:
    """Weights of country given category: country weight x affinity."""
    base = weights.where(F.col("draw") == "country").select(F.col("value").alias("_country"), F.col("weight").alias("_base"))
    aff = weights.where(F.col("draw") == "country_affinity").select("given", "value", "weight")
    joined = aff.join(base, aff["value"] == base["_country"])
    return joined.select(
        F.lit("country_given_category").alias("draw"),
        "given",
        "value",
        (F.col("weight") * F.col("_base")).alias("weight"),
    )


def apart(df: DataFrame) -> DataFrame:
    """``df``, with the code that Spark generates for it kept apart from that of
    later steps. The JVM doesn't compile methods of more than 8,000 bytes, and many
    draws in one method run several times slower. Asking for at most a million
    partitions moves no rows."""
    return df.coalesce(1_000_000)


def weighted_choice(df: DataFrame, bounds: DataFrame, draw: str, out: str, seed, key: str = "order_id", given: Column | None = None) -> DataFrame:
    """Add column ``out`` drawn from ``draw``'s weights given ``given``
    (marginal when None), one hash per row."""
    b = bounds.where(F.col("draw") == draw).select(
        F.col("given").alias("_g"), F.col("value").alias(out), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("total").alias("_t")
    )
    g = F.coalesce(given, F.lit("")) if given is not None else F.lit("")
    left = df.withColumn("_gk", g).withColumn("_hv", uniform_hash(seed, draw, key))
    pos = F.pmod(F.col("_hv"), F.col("_t"))
    joined = left.join(b, (left["_gk"] == b["_g"]) & (pos >= b["_lo"]) & (pos < b["_hi"]), "left")
    return apart(joined.drop("_gk", "_hv", "_g", "_lo", "_hi", "_t"))


def index_within(df: DataFrame, group: list[str], order: list[str], name: str = "idx") -> DataFrame:
    """0-based position of each row within its ``group`` under ``order`` (a
    total order), computed without gathering a group into one task.

    Rows are range-partitioned and sorted by (group, order); each task's
    rows then carry consecutive ids. They are written once, since counting
    and numbering must see the same division into tasks. Per (group, task)
    counts give every task's offset within the group through a small window
    over tasks.
    """
    ranged = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ranged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), "numbered").withColumn("_task", F.shiftright("_mid", 33))
    stats = ranged.groupBy(*group, "_task").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranged.join(stats.drop("_n"), on=[*group, "_task"])
    return out.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first")).drop("_mid", "_task", "_first", "_offset")


def random_text(seed, tag: str, key: str, length: int) -> Column:
    """``length`` characters of [A-Za-z0-9], one hash per character."""
    chars = [
        F.substring(F.lit(ID_ALPHABET), (F.pmod(uniform_hash(seed, f"{tag}{i}", key), F.lit(len(ID_ALPHABET))) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return F.concat(*chars)


def with_random_ids(df: DataFrame, seed, key: str = "order_id") -> DataFrame:
    """Add the random texts ``customer_id`` and ``payment_txn_id``."""
    for name, length in (("customer_id", 10), ("payment_txn_id", 12)):
        df = apart(df.withColumn(name, random_text(seed, name, key, length)))
    return df


def invented_name(seed, key: str) -> Column:
    first = F.array(*[F.lit(n) for n in FIRST_NAMES])
    last = F.array(*[F.lit(n) for n in LAST_NAMES])
    pick_first = F.element_at(first, (F.pmod(uniform_hash(seed, "first_name", key), F.lit(len(FIRST_NAMES))) + 1).cast("int"))
    pick_last = F.element_at(last, (F.pmod(uniform_hash(seed, "last_name", key), F.lit(len(LAST_NAMES))) + 1).cast("int"))
    return F.concat_ws(" ", pick_first, pick_last)


def drawn_instant(seed, key: str) -> Column:
    """The instant of a drawn ``_year``, ``_month`` and ``_hour`` (UTC), with a
    uniform day of that month and a uniform minute."""
    year, month = F.col("_year").cast("int"), F.col("_month").cast("int")
    days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    day = (F.lit(1) + F.pmod(uniform_hash(seed, "day", key), days)).cast("int")
    minute = uniform_int(seed, "minute", key, 0, 59).cast("int")
    wall = F.make_timestamp_ntz(year, month, day, F.col("_hour").cast("int"), minute, F.lit(0))
    epoch = F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall))


def usable_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("category").isNotNull() & F.col("unit_price").isNotNull())


def check_categories(weights: DataFrame, catalog: DataFrame) -> None:
    """Fail when a weighted category has no usable catalog row."""
    wanted = weights.where(F.col("draw") == "category").select(F.col("value").alias("category")).distinct()
    have = usable_catalog(catalog).select("category").distinct()
    missing = [r.category for r in wanted.join(have, "category", "left_anti").limit(20).collect()]
    if missing:
        raise ValueError(f"categories with no usable catalog row: {missing}")


def generate_orders(spark: SparkSession, catalog: DataFrame, weights: DataFrame, n: int, start_id: int = 1, seed: int = 1234) -> DataFrame:
    """``n`` orders with ids start_id .. start_id + n - 1, drawn from the
    weights: category, then a uniform product of it; country given category
    (base x affinity); city given country; year; month given category; a
    uniform day of that month; hour given country; a uniform minute;
    payment type, website, a 70% success and a reason given payment type
    on failure. Columns follow the generator's typed schema."""
    check_categories(weights, catalog)
    all_weights = weights.select("draw", "given", "value", "weight").unionByName(country_given_category(weights))
    bounds = materialize(cumulative_bounds(all_weights), "weight-bounds")

    products = index_within(
        usable_catalog(catalog).select("product_id", "product_name", "category", "unit_price"), ["category"], ["product_id"], "_pidx"
    )
    sizes = usable_catalog(catalog).groupBy(F.col("category").alias("_cat")).agg(F.count(F.lit(1)).alias("_size"))
    sizes = materialize(sizes, "category-sizes")

    df = spark.range(start_id, start_id + n).withColumnRenamed("id", "order_id")
    df = weighted_choice(df, bounds, "category", "_category", seed)
    df = df.join(sizes, df["_category"] == sizes["_cat"]).drop("_cat")
    df = df.withColumn("_pidx", F.pmod(uniform_hash(seed, "product", "order_id"), F.col("_size"))).drop("_size")
    df = df.join(products, (df["_category"] == products["category"]) & (df["_pidx"] == products["_pidx"])).drop("_pidx", "_category")
    df = weighted_choice(df, bounds, "country_given_category", "country", seed, given=F.col("category"))
    df = weighted_choice(df, bounds, "city", "city", seed, given=F.col("country"))
    df = weighted_choice(df, bounds, "year", "_year", seed)
    df = weighted_choice(df, bounds, "month", "_month", seed, given=F.col("category"))
    df = weighted_choice(df, bounds, "hour", "_hour", seed, given=F.col("country"))
    df = weighted_choice(df, bounds, "payment_type", "payment_type", seed)
    df = weighted_choice(df, bounds, "website", "ecommerce_website_name", seed)
    df = weighted_choice(df, bounds, "failure_reason", "_reason", seed, given=F.col("payment_type"))

    qty = uniform_int(seed, "qty", "order_id", 18, 80).cast("int")
    success = F.pmod(uniform_hash(seed, "success", "order_id"), F.lit(10)) < 7

    return with_random_ids(df, seed).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "customer_id",
        invented_name(seed, "order_id").alias("customer_name"),
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "payment_type",
        qty.alias("qty"),
        F.round(F.col("unit_price") * qty, 2).cast("double").alias("price"),
        drawn_instant(seed, "order_id").alias("datetime"),
        "country",
        "city",
        "ecommerce_website_name",
        "payment_txn_id",
        success.alias("payment_txn_success"),
        F.when(success, F.lit("")).otherwise(F.col("_reason")).alias("failure_reason"),
    )
