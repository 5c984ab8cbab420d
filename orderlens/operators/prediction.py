"""Learning from past orders: which payments fail, which customers return, and
next year's demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parse import payment_succeeded
from orderlens.sources.tables import materialize

FEATURES = ("payment_type", "ecommerce_website_name", "product_category", "country", "price_band", "qty_band")


def failure_features(orders: DataFrame) -> DataFrame:
    """Orders with a recognised payment outcome, as features and ``label``, 1 for
    a failed payment. Prices and quantities are banded by their powers of two,
    as failures don't rise evenly with them."""
    def band(column: str):
        return F.floor(F.log2(F.greatest(F.col(column).cast("double"), F.lit(1.0)))).cast("string")

    label = (~payment_succeeded("payment_txn_success")).cast("double")
    rows = orders.select("order_id", "datetime", *FEATURES[:4], band("price").alias("price_band"), band("qty").alias("qty_band"), label.alias("label"))
    return rows.where("label IS NOT NULL")


def score_failures(past: DataFrame, new: DataFrame) -> DataFrame:
    """(order_id, p_failure) for the ``new`` orders, learnt from ``past`` ones by
    logistic regression. Values are hashed, so those not seen before still score."""
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096)
    model = Pipeline(stages=[hasher, LogisticRegression(family="binomial", regParam=1e-4)]).fit(past)
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("p_failure"))


def forecast_units(orders: DataFrame, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    """Units expected per category and month in the year after the last one: the
    straight trend of the category's yearly units, divided by each month's share
    of all its units. Months never sold in are 0. The last year should be whole.
    Orders dated before ``first_year`` or after ``last_year`` are faults and don't
    count."""
    orders = orders.where(F.year("datetime").between(first_year, last_year))
    yearly = orders.groupBy("product_category", F.year("datetime").alias("year")).agg(F.sum("qty").alias("units"))
    following = (orders.agg(F.max(F.year("datetime"))).first()[0] or 0) + 1
    slope = F.regr_slope(F.col("units").cast("double"), F.col("year").cast("double"))
    level = F.avg("units") + F.coalesce(slope, F.lit(0.0)) * (F.lit(following) - F.avg("year"))
    trend = yearly.groupBy("product_category").agg(F.greatest(level, F.lit(0.0)).alias("level"), F.sum("units").alias("all_units"))
    by_month = [F.coalesce(F.sum(F.when(F.month("datetime") == m, F.col("qty"))), F.lit(0)) for m in range(1, 13)]
    months = orders.groupBy("product_category").agg(F.array(*by_month).alias("months")).select("product_category", F.posexplode("months").alias("at", "units"))
    share = F.coalesce(F.try_divide("units", "all_units"), F.lit(0.0))
    return months.join(trend, "product_category").select(
        "product_category", F.lit(following).alias("year"), (F.col("at") + 1).alias("month"), (F.col("level") * share).alias("forecast_units")
    )


RETURN_FEATURES = ("orders_log", "days_since_log", "days_known_log", "orders_half_year", "orders_year")


def customer_history(orders: DataFrame, until: str) -> DataFrame:
    """Per customer with an order before ``until``: how many, how recent and how
    long ago the first, on logarithmic scales where they spread widely."""
    end = F.lit(until).cast("timestamp_ntz")
    days = F.datediff(end.cast("date"), F.col("datetime").cast("date"))
    history = orders.where(F.col("datetime") < end).groupBy("customer_id").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("orders_log"), F.log1p(F.min(days).cast("double")).alias("days_since_log"), F.log1p(F.max(days).cast("double")).alias("days_known_log"),
        F.count_if(days <= 182).cast("double").alias("orders_half_year"), F.count_if(days <= 365).cast("double").alias("orders_year"),
    )
    return history


def score_returns(orders: DataFrame, now: str = "2024-07-01", learn_from: Sequence[str] = ("2023-07-01", "2024-01-01"), first_year: int = 2021) -> DataFrame:
    """(customer_id, p_return): how likely each customer known before ``now`` is to
    order again within the next half year. Nothing later is looked at.

    Who comes back is learnt from the same half of the year before, between the two
    dates of ``learn_from``, since sales have seasons. Orders dated before
    ``first_year`` are faults and don't count."""
    start, end, today = (F.lit(t).cast("timestamp_ntz") for t in (*learn_from, now))
    orders = orders.where((F.year("datetime") >= first_year) & (F.col("datetime") < today))
    back = orders.where((F.col("datetime") >= start) & (F.col("datetime") < end)).select("customer_id").distinct().withColumn("label", F.lit(1.0))
    past = materialize(customer_history(orders, learn_from[0]).join(back, "customer_id", "left").na.fill(0.0, ["label"]), "customer-history")
    known, share = customer_history(orders, now), past.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return known.select("customer_id", F.lit(share).alias("p_return"))
    assemble = VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features")
    model = Pipeline(stages=[assemble, LogisticRegression(family="binomial", regParam=1e-4)]).fit(past)
    return model.transform(known).select("customer_id", vector_to_array("probability")[1].alias("p_return"))
