"""Restated monthly figures against the cleaner run for each report, spellings, and
return scores against who came back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import assert_same, duck, duck_rows, spark_rows, tables_dir
from jobs import job
from orderlens.operators import cleaning, prediction, restatements
from orderlens.plans.orders import cleaned_feed
from orderlens.plans.reference_sql import reference_sql
from orderlens.sources.tables import materialize, read_table


def reported(feed, month: dt.date):
    """Sales by month from a cleaner that sees only lines loaded by then."""
    end = (month.replace(day=28) + dt.timedelta(days=5)).replace(day=1)
    clean = cleaning.clean_orders(feed.where(F.col("loaded_at") < F.lit(str(end)).cast("timestamp_ntz")))
    sales = clean.where(F.year("datetime").between(2021, 2024)).groupBy(F.trunc(F.col("datetime").cast("date"), "month").alias("m"))
    return {r.m: tuple(r)[1:] for r in sales.agg(F.count("*"), F.sum("qty"), F.sum("price")).collect()}


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_reports_equal_the_cleaner_run_by_then(spark, request, name):
    feed = read_table(spark, request.getfixturevalue(name), "order_feed")
    rows = restatements.restatements(feed).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report_month, {})[r.sales_month] = (r.orders, r.units, r.revenue)
    months = sorted(by_report)
    assert len(rows) == sum(map(len, by_report.values()))
    for month in (months[0], months[5], months[len(months) // 2], months[-2], months[-1]):
        assert {m: v for m, v in by_report[month].items() if v[0]} == reported(feed, month)
    for sales_month, (_, _, revenue) in by_report[months[-1]].items():
        assert sum(r.revenue_change for r in rows if r.sales_month == sales_month) == revenue


def test_lines_that_displace_orders_restate_their_month(spark):
    """Made-up lines: order 5 is delivered again under a smaller payment id and another
    month, and order 4 later takes payment 7 from order 6."""
    base = {c: F.lit(v) for c, v in {"customer_id": "1", "customer_name": "N", "product_id": "1", "product_name": "P", "product_category": "C", "payment_type": "T", "country": "NO", "city": "Oslo", "ecommerce_website_name": "W", "payment_txn_success": "true"}.items()}
    made = [("5", "9", "2", "10.00", "2021-01-05", "2021-01-20"), ("5", "8", "3", "11.00", "2021-02-05", "2021-03-01"), ("6", "7", "1", "5.00", "2021-01-06", "2021-01-21"), ("4", "7", "4", "6.00", "2021-01-07", "2021-04-02")]
    rows = spark.createDataFrame(made, "order_id string, payment_txn_id string, qty string, price string, day string, loaded string")
    feed = rows.select("*", *[v.alias(c) for c, v in base.items()], F.lit(None).cast("string").alias("failure_reason"), F.concat("day", F.lit("T10:00:00Z")).alias("datetime"), F.col("loaded").cast("timestamp_ntz").alias("loaded_at"))
    got = {(r.report_month.month, r.sales_month.month): (r.orders, r.units, float(r.revenue), float(r.revenue_change)) for r in restatements.restatements(feed).collect()}
    assert got == {(1, 1): (2, 3, 15.0, 15.0), (2, 1): (2, 3, 15.0, 0.0), (3, 1): (1, 1, 5.0, -10.0), (3, 2): (1, 3, 11.0, 11.0), (4, 1): (1, 4, 6.0, 1.0), (4, 2): (1, 3, 11.0, 0.0)}


def test_spellings_on_odd_rows_and_twice(spark, odd):
    once = materialize(job("unify_order_spellings")(spark, odd), "spelt-test")
    assert_same(spark_rows(once), duck_rows(duck(odd), reference_sql("unify_order_spellings")))
    from orderlens.operators.spellings import rare_spellings, unify_spellings

    assert rare_spellings(once).count() == 0 and unify_spellings(once).exceptAll(once).count() == 0


def area_of(scored):
    return {c: BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(scored) for c in ("p_return", "orders")}


def test_return_scores_are_calibrated_and_rank_customers(spark):
    tables = tables_dir("sf0.1")
    orders = materialize(cleaned_feed(spark, tables).where(F.year("datetime").between(2021, 2024)), "return-test")
    later = F.col("datetime") >= F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    known = orders.where(~later).groupBy("customer_id").agg(F.count("*").cast("double").alias("orders"))
    back = orders.where(later).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    scored = materialize(prediction.score_returns(orders).join(known, "customer_id").join(back, "customer_id", "left").na.fill(0.0, ["label"]), "return-test")
    assert scored.count() == known.count()
    mean, share, n = scored.agg(F.avg("p_return"), F.avg("label"), F.count("*")).first()
    assert abs(mean - share) <= max(0.05, 3 * (share * (1 - share) / n) ** 0.5)
    area = area_of(scored)
    assert area["p_return"] >= area["orders"] - 0.03
    assert prediction.score_returns(orders.limit(0)).count() == 0
