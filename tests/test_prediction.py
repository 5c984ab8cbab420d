"""Failure scores rank held-out payments better than chance and are calibrated;
the forecast continues a straight trend exactly."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import tables_dir
from jobs import job
from orderlens.operators import prediction
from orderlens.plans.orders import cleaned_feed


def test_failure_scores_on_the_latest_year(spark):
    tables = tables_dir("sf0.01")
    actual = prediction.failure_features(cleaned_feed(spark, tables)).where("datetime >= timestamp_ntz'2024-01-01'")
    scored = job("payment_failure_model")(spark, tables).join(actual.select("order_id", "label"), "order_id").cache()
    assert scored.count() == actual.count()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_failure").evaluate(scored) >= 0.58
    low, high, mean, rate = scored.agg(F.min("p_failure"), F.max("p_failure"), F.avg("p_failure"), F.avg("label")).first()
    assert 0 <= low <= high <= 1 and abs(mean - rate) < 0.03


def test_forecast_continues_a_trend(spark):
    # Made-up units: 30, 60 and 90 a year, a third of them in May, the rest in June.
    rows = [("a", f"{2020 + y}-0{m}-01 00:00:00", 10 * y * k) for y in (1, 2, 3) for m, k in ((5, 1), (6, 2))] + [("b", "2023-01-31 00:00:00", 4)]
    rows += [(c, f"{y}-05-01 00:00:00", 1000) for c in "ab" for y in (1960, 1990, 2031)]  # faulty years
    orders = spark.createDataFrame(rows, "product_category string, at string, qty int").withColumn("datetime", F.col("at").cast("timestamp_ntz"))
    got = {(r.product_category, r.month): round(r.forecast_units, 6) for r in prediction.forecast_units(orders).where("year = 2024").collect()}
    assert len(got) == 24
    assert {k: v for k, v in got.items() if v} == {("a", 5): 40.0, ("a", 6): 80.0, ("b", 1): 4.0}
    assert prediction.forecast_units(orders.limit(0)).count() == 0
