"""How each month's sales figures changed from one monthly report to the next.

A report covers the cleaned orders of all lines loaded by the end of its month. The
cleaner isn't run again for each report: every line that ever wins its order id gets
the months from which and until which it does, and its figures are added in the
first report and taken off in the later one. Only payment ids that several orders
held are looked at month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parse import typed_columns
from orderlens.operators.cleaning import drop_incomplete, keep_first, required_of, survivor_columns, survivor_order
from orderlens.schema import NUMERIC_IDS, ORDER_KEY, PAYMENT_KEY, REVENUE
from orderlens.sources.tables import materialize

MEASURES = {"orders": "bigint", "units": "bigint", "revenue": REVENUE}


def _month(clock: str) -> Column:
    return F.trunc(F.col(clock).cast("date"), "month")


def _summed(sign: int = 1) -> list[Column]:
    return [(sign * F.sum(m)).cast(kind).alias(m) for m, kind in MEASURES.items()]


def order_winners(feed: DataFrame) -> DataFrame:
    """Every complete line that wins its order id at some time, with ``since``, the
    month of the first report that has it, and ``until``, that of the first without
    it, or NULL. Lines of a key are first cut to the best of each month."""
    names = NUMERIC_IDS.names
    lines = drop_incomplete(feed.select(*typed_columns(NUMERIC_IDS), _month("loaded_at").alias("since")), required_of(NUMERIC_IDS))
    lines = keep_first(lines, [ORDER_KEY, "since"], survivor_order(names, ORDER_KEY))
    # NULLs sort last, as in the cleaner.
    parts = [part for c in survivor_columns(names, ORDER_KEY) for part in (F.col(c).isNull(), F.col(c))]
    key = F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
    over_time = Window.partitionBy(ORDER_KEY).orderBy("since")
    before = F.min("_key").over(over_time.rowsBetween(Window.unboundedPreceding, -1))
    winners = lines.withColumn("_key", key).withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_key") < F.col("_before")))
    return winners.drop("_key", "_before").withColumn("until", F.lead("since").over(over_time))


def restatements(feed: DataFrame, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    """``report_month, sales_month, orders, units, revenue, revenue_change``: one row
    for each monthly report and each month that has had sales by then, 0 if later
    lines displaced all of them. Reports reach from the first to the last month in
    which lines were loaded. Orders dated outside the given years are faults."""
    sales_month = _month("datetime").alias("sales_month")
    winners = order_winners(feed).select(
        ORDER_KEY, PAYMENT_KEY, "since", "until", sales_month, F.lit(1).alias("orders"), F.col("qty").alias("units"), F.col("price").alias("revenue")
    )
    winners = materialize(winners, "order-winners")
    shared = materialize(winners.groupBy(PAYMENT_KEY).count().where("count > 1").select(PAYMENT_KEY), "shared-payments")
    last = feed.agg(F.max(_month("loaded_at"))).scalar()

    alone = winners.join(shared, PAYMENT_KEY, "left_anti")
    added = alone.groupBy(F.col("since").alias("report_month"), "sales_month").agg(*_summed())
    gone = alone.where("until IS NOT NULL").groupBy(F.col("until").alias("report_month"), "sales_month").agg(*_summed(-1))

    # Of the orders that hold a payment id in a report, the smallest has it.
    end = F.coalesce(F.add_months("until", -1), F.col("last"))
    monthly = winners.join(shared, PAYMENT_KEY, "left_semi").withColumn("last", last).withColumn("report_month", F.explode(F.sequence("since", end, F.expr("interval 1 month"))))
    held = monthly.groupBy(PAYMENT_KEY, "report_month").agg(F.min_by(F.struct("sales_month", *MEASURES), ORDER_KEY).alias("first")).select("report_month", "first.*")
    level = held.groupBy("report_month", "sales_month").agg(*_summed())
    ends = level.select(F.add_months("report_month", 1).alias("report_month"), "sales_month", *[(-F.col(m)).cast(kind).alias(m) for m, kind in MEASURES.items()])

    # From here on there is a row for each pair of months at most.
    changes = added.unionByName(gone).unionByName(level).unionByName(ends).where(F.year("sales_month").between(first_year, last_year))
    changes = materialize(changes.groupBy("report_month", "sales_month").agg(*_summed()), "sales-changes")
    grid = changes.groupBy("sales_month").agg(F.min("report_month").alias("first")).withColumn("last", last)
    grid = grid.select("sales_month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report_month"))
    so_far = Window.partitionBy("sales_month").orderBy("report_month")
    totals = grid.join(changes, ["report_month", "sales_month"], "left").select(
        "report_month", "sales_month", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()],
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue_change"),
    )
    return totals
