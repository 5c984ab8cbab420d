"""Sales analytics over cleaned orders.

Measures: ``units`` = sum of qty, ``orders`` = number of rows, ``revenue`` =
sum of the line total. "Top selling" ranks by units, "traffic" by orders.
``rank`` is 1 + the number of rows in the same group with a larger measure,
so tied leaders share a rank and are all returned. Text keys compare
exactly: case and trailing spaces matter.

Scale notes. Every aggregation is partial on the map side, so a hot country
or product is combined before it is shuffled. Month, hour and weekday grids
are built by conditional aggregation in the same pass (no join to a
calendar table). Top-k filters are written as ``rank() <= k`` so the
optimizer adds a per-task group limit before the exchange. Full rankings go
through a histogram of measure values, so no single task sorts every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parse import payment_succeeded
from orderlens.schema import REVENUE


def zero_money() -> Column:
    return F.lit(0).cast(REVENUE)


def units() -> Column:
    return F.coalesce(F.sum("qty").cast("bigint"), F.lit(0).cast("bigint")).alias("units")


def orders() -> Column:
    return F.count(F.lit(1)).alias("orders")


def revenue() -> Column:
    return F.coalesce(F.sum("price").cast(REVENUE), zero_money()).alias("revenue")


def sales(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """units, orders and revenue per ``keys``."""
    return df.groupBy(*keys).agg(units(), orders(), revenue())


def paid_only(df: DataFrame) -> DataFrame:
    """Rows whose payment is recorded as a success."""
    return df.where(payment_succeeded("payment_txn_success"))


def top_ranked(df: DataFrame, within: Sequence[str], measure: str, k: int) -> DataFrame:
    """Rows of rank <= k by ``measure`` (descending) within ``within``; ties
    at the boundary are all kept."""
    w = Window.partitionBy(*within).orderBy(F.col(measure).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def rank_desc(df: DataFrame, measure: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` = 1 + rows of the same ``within`` group with a larger
    ``measure``, for every row.

    The window runs over the distinct measure values of a group, not its
    rows (n groups summing to N rows hold at most about sqrt(2N) distinct
    counts), then joins back on (group, value).
    """
    hist = df.groupBy(*within, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*within).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        *[F.col(c).alias(f"_h_{c}") for c in (*within, measure)],
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank"),
    )
    cond = [df[c].eqNullSafe(hist[f"_h_{c}"]) for c in (*within, measure)]
    return df.join(hist, on=cond, how="inner").drop(*[f"_h_{c}" for c in (*within, measure)])


def top_category(orders_df: DataFrame, by: Sequence[str] = (), k: int = 1) -> DataFrame:
    """Top-selling product categories by units, per ``by`` (e.g. country)."""
    agg = sales(orders_df, [*by, "product_category"])
    out = top_ranked(agg, by, "units", k)
    return out.select(*by, "product_category", "units", "orders", "revenue", "rank")


def top_products(orders_df: DataFrame, by: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The k best-selling products by units, ties included, per ``by``."""
    agg = sales(orders_df, [*by, "product_id"])
    out = top_ranked(agg, by, "units", k)
    return out.select(*by, "product_id", "units", "orders", "revenue", "rank")


def monthly_popularity(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every ``keys`` combination present and every month 1..12 (years
    pooled): units, orders (0 when none) and units_change from the previous
    month (NULL for January).

    One aggregation computes all twelve months per key; the grid is then
    unrolled with ``inline``, so there is no calendar join and no window.
    """
    month = F.month("datetime")
    aggs = []
    for m in range(1, 13):
        aggs.append(F.coalesce(F.sum(F.when(month == m, F.col("qty"))).cast("bigint"), F.lit(0).cast("bigint")).alias(f"u{m}"))
        aggs.append(F.count_if(month == m).alias(f"o{m}"))
    wide = orders_df.groupBy(*keys).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                F.col(f"u{m}").alias("units"),
                F.col(f"o{m}").alias("orders"),
                (F.col(f"u{m}") - F.col(f"u{m - 1}") if m > 1 else F.lit(None).cast("bigint")).alias("units_change"),
            )
            for m in range(1, 13)
        ]
    )
    return wide.select(*keys, F.inline(cells))


# Calendar buckets: expression, first and last value.
BUCKETS = {
    "hour": (lambda: F.hour("datetime"), 0, 23),
    "weekday": (lambda: F.weekday("datetime") + 1, 1, 7),  # 1 = Monday
    "month": (lambda: F.month("datetime"), 1, 12),
}


def peak_times(orders_df: DataFrame, bucket: str = "hour", by: Sequence[str] = ()) -> DataFrame:
    """orders and revenue for every hour, weekday or month (0 when none),
    ranked by orders within ``by``."""
    expr, lo, hi = BUCKETS[bucket]
    b = expr()
    aggs = []
    for v in range(lo, hi + 1):
        aggs.append(F.count_if(b == v).alias(f"o{v}"))
        aggs.append(F.coalesce(F.sum(F.when(b == v, F.col("price"))).cast(REVENUE), zero_money()).alias(f"r{v}"))
    wide = orders_df.groupBy(*by).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(v).alias(bucket), F.col(f"o{v}").alias("orders"), F.col(f"r{v}").alias("revenue"))
            for v in range(lo, hi + 1)
        ]
    )
    grid = wide.select(*by, F.inline(cells))
    # At most 24 rows per group: a plain window is bounded.
    w = Window.partitionBy(*by).orderBy(F.col("orders").desc())
    return grid.withColumn("rank", F.rank().over(w)).select(*by, bucket, "orders", "revenue", "rank")


def top_locations(orders_df: DataFrame) -> DataFrame:
    """Countries (level 'country', city NULL) and (country, city) pairs
    (level 'city') by orders and revenue, ranked by orders within level."""
    agg = (
        orders_df.groupingSets([["country"], ["country", "city"]], "country", "city")
        .agg(orders(), revenue(), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 0, F.lit("city")).otherwise(F.lit("country")).alias("level"),
            "country",
            "city",
            "orders",
            "revenue",
        )
    )
    return rank_desc(agg, "orders", ["level"]).select("level", "country", "city", "orders", "revenue", "rank")


def category_summary(orders_df: DataFrame) -> DataFrame:
    """units, orders, revenue and share of all units per category."""
    agg = sales(orders_df, ["product_category"])
    total = agg.agg(F.sum("units")).scalar()
    share = F.when(total != 0, F.col("units") / total).cast("double")
    return agg.select("product_category", "units", "orders", "revenue", share.alias("unit_share"))


def category_share_by_country(orders_df: DataFrame) -> DataFrame:
    """Each category's share of its country's units."""
    agg = orders_df.groupBy("country", "product_category").agg(units(), orders())
    # One window row per category of a country: bounded by the category count.
    total = F.sum("units").over(Window.partitionBy("country"))
    share = F.when(total != 0, F.col("units") / total).cast("double")
    return agg.select("country", "product_category", "units", "orders", share.alias("unit_share"))


def website_share(orders_df: DataFrame) -> DataFrame:
    """orders, revenue and share of all orders per shop front."""
    agg = orders_df.groupBy("ecommerce_website_name").agg(orders(), revenue())
    total = agg.agg(F.sum("orders")).scalar()
    return agg.select(
        "ecommerce_website_name", "orders", "revenue", (F.col("orders") / total).cast("double").alias("order_share")
    )


def payment_failures(orders_df: DataFrame) -> DataFrame:
    """Failed payments per (payment_type, failure_reason) with the type's
    payments and failure rate; rows without a recognised outcome are left
    out."""
    ok = payment_succeeded("payment_txn_success")
    known = orders_df.where(ok.isNotNull()).select("payment_type", "failure_reason", (~ok).alias("failed"))
    agg = known.groupBy("payment_type", "failed", "failure_reason").agg(F.count(F.lit(1)).alias("n"))
    by_type = Window.partitionBy("payment_type")
    out = agg.select(
        "payment_type",
        "failure_reason",
        "failed",
        F.col("n").alias("failures"),
        F.sum("n").over(by_type).alias("payments"),
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).over(by_type).alias("type_failures"),
    )
    return out.where("failed").select(
        "payment_type",
        "failure_reason",
        "failures",
        "payments",
        (F.col("type_failures") / F.col("payments")).cast("double").alias("failure_rate"),
    )


def sales_by_year(orders_df: DataFrame) -> DataFrame:
    agg = orders_df.groupBy(F.year("datetime").alias("year")).agg(orders(), units(), revenue())
    return agg.select("year", "orders", "units", "revenue")


def category_units_by_year(orders_df: DataFrame) -> DataFrame:
    """Units per category and year, with the change from the previous
    calendar year (NULL when that year has no rows for the category)."""
    agg = orders_df.groupBy("product_category", F.year("datetime").alias("year")).agg(units())
    # One window row per year of a category: bounded.
    w = Window.partitionBy("product_category").orderBy("year")
    prev_year, prev_units = F.lag("year").over(w), F.lag("units").over(w)
    change = F.when(prev_year == F.col("year") - 1, F.col("units") - prev_units)
    return agg.select("product_category", "year", "units", change.alias("units_change"))


def daily_sales_by_country(orders_df: DataFrame) -> DataFrame:
    agg = orders_df.groupBy("country", F.to_date("datetime").alias("order_date")).agg(orders(), units(), revenue())
    return agg.select("country", "order_date", "orders", "units", "revenue")


def retention(orders: DataFrame, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    """Per month of first order (``cohort``) and number of months since: how
    many of the cohort's customers ordered, their share and revenue. Months in
    which nobody came back are listed too, up to the latest with any order."""
    month = F.trunc(F.col("datetime").cast("date"), "month")
    monthly = (
        orders.where(F.year("datetime").between(first_year, last_year))
        .groupBy("customer_id", month.alias("month")).agg(F.sum("price").cast(REVENUE).alias("revenue"))
    )
    # One window row per customer and month.
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int")
    counts = joined.groupBy("cohort", later.alias("later")).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("later", F.struct("customers", "revenue")))).alias("found"),
        F.max(F.add_months("cohort", F.col("later"))).alias("latest"),
    )
    # One row per cohort: no more than there are months.
    latest = F.max("latest").over(Window.partitionBy(F.lit(1)))
    span = cohorts.withColumn("span", F.months_between(latest, "cohort").cast("int"))
    grid = span.select("cohort", "found", F.explode(F.sequence(F.lit(0), F.col("span"))).alias("months_later"))
    size, now = F.try_element_at("found", F.lit(0)).customers, F.try_element_at("found", F.col("months_later"))
    customers = F.coalesce(now.customers, F.lit(0).cast("bigint"))
    return grid.select(
        "cohort", "months_later", size.alias("cohort_size"), customers.alias("customers"),
        (customers / size).alias("retention"), F.coalesce(now.revenue, F.lit(0).cast(REVENUE)).alias("revenue"),
    )


def sales_answers(orders: DataFrame) -> DataFrame:
    """What sells best, when each category sells, where and at what hour orders
    come in, overall and per country, as long rows (question, country, item,
    orders, units, revenue, rank) with every month, location and hour."""
    none = F.lit(None).cast("string")

    def rows(question, df, country, item, units=None):
        return df.select(
            F.lit(question).alias("question"),
            (F.col(country) if country else none).alias("country"),
            item.cast("string").alias("item"),
            F.col("orders").cast("bigint").alias("orders"),
            (F.col(units) if units else F.lit(None)).cast("bigint").alias("units"),
            F.col("revenue").alias("revenue"),
            F.col("rank").cast("int").alias("rank"),
        )

    monthly = monthly_popularity(orders, ["product_category"])
    by_month = top_ranked(monthly, ["product_category"], "units", 12).withColumn("revenue", F.lit(None).cast("decimal(28,2)"))
    monthly_c = monthly_popularity(orders, ["country", "product_category"])
    by_month_c = top_ranked(monthly_c, ["country", "product_category"], "units", 12).withColumn(
        "revenue", F.lit(None).cast("decimal(28,2)")
    )
    locations = top_locations(orders)
    parts = [
        rows("top_category", top_category(orders), None, F.col("product_category"), "units"),
        rows("top_category", top_category(orders, by=["country"]), "country", F.col("product_category"), "units"),
        rows("popularity_by_month", by_month, None, F.concat_ws(" month ", "product_category", "month"), "units"),
        rows("popularity_by_month", by_month_c, "country", F.concat_ws(" month ", "product_category", "month"), "units"),
        rows("top_location", locations, "country", F.coalesce("city", "level")),
        rows("peak_hour", peak_times(orders, "hour"), None, F.col("hour")),
        rows("peak_hour", peak_times(orders, "hour", by=["country"]), "country", F.col("hour")),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
