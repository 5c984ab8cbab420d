"""Sales questions over the cleaned order feed.

What sells best, overall and per country; how products and categories move
through the year; where and when orders come in; how payments fail. Failed
payments count as sales unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import analytics, prediction, restatements, trends
from orderlens.plans.orders import cleaned_feed
from orderlens.sources.tables import materialize, output_dir, read_table


def top_category(spark: SparkSession, tables: str) -> DataFrame:
    """The top-selling category by units; tied leaders all appear."""
    return analytics.top_category(cleaned_feed(spark, tables))


def top_category_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """The top-selling category by units in each country."""
    return analytics.top_category(cleaned_feed(spark, tables), by=["country"])


def top_category_by_country_paid(spark: SparkSession, tables: str) -> DataFrame:
    """As top_category_by_country, counting only successful payments."""
    return analytics.top_category(analytics.paid_only(cleaned_feed(spark, tables)), by=["country"])


def category_popularity_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_popularity(cleaned_feed(spark, tables), ["product_category"])


def product_popularity_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_popularity(cleaned_feed(spark, tables), ["product_id"])


def category_popularity_by_country_month(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_popularity(cleaned_feed(spark, tables), ["country", "product_category"])


def product_popularity_by_country_month(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_popularity(cleaned_feed(spark, tables), ["country", "product_id"])


def top_locations(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.top_locations(cleaned_feed(spark, tables))


def peak_hours(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.peak_times(cleaned_feed(spark, tables), "hour")


def peak_weekdays(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.peak_times(cleaned_feed(spark, tables), "weekday")


def peak_months(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.peak_times(cleaned_feed(spark, tables), "month")


def peak_hours_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.peak_times(cleaned_feed(spark, tables), "hour", by=["country"])


def category_sales_summary(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.category_summary(cleaned_feed(spark, tables))


def category_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.category_share_by_country(cleaned_feed(spark, tables))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.top_products(cleaned_feed(spark, tables), k=10)


def top_products_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.top_products(cleaned_feed(spark, tables), by=["country"], k=10)


def website_share(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.website_share(cleaned_feed(spark, tables))


def payment_failure_summary(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.payment_failures(cleaned_feed(spark, tables))


def sales_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.sales_by_year(cleaned_feed(spark, tables))


def category_units_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.category_units_by_year(cleaned_feed(spark, tables))


def daily_sales_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.daily_sales_by_country(cleaned_feed(spark, tables))


def customer_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers come back in the months after their first order."""
    return analytics.retention(cleaned_feed(spark, tables))


def sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """The four sales questions in one run, overall and per country. The
    cleaned orders are written once and every answer reads them."""
    out = output_dir(spark, "sales_report")
    cleaned_feed(spark, tables).write.mode("overwrite").parquet(f"{out}/orders")
    analytics.sales_answers(spark.read.parquet(f"{out}/orders")).write.mode("overwrite").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def find_order_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Which categories, payment types, places and times go together in the
    cleaned orders, and how strongly, without knowing any planted weights."""
    return trends.trait_pairs(cleaned_feed(spark, tables), trends.order_traits())


def payment_failure_model(spark: SparkSession, tables: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """How likely each payment from ``cutoff`` on is to fail, learnt from the
    orders before it."""
    rows = materialize(prediction.failure_features(cleaned_feed(spark, tables)), "failure-features")
    early = F.col("datetime") < F.lit(cutoff).cast("timestamp_ntz")
    return prediction.score_failures(rows.where(early), rows.where(~early))


def monthly_units_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next year's monthly units per category, from trend and season."""
    return prediction.forecast_units(materialize(cleaned_feed(spark, tables), "forecast-orders"))


def customer_return_model(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each customer is to order again within the next half year."""
    return prediction.score_returns(materialize(cleaned_feed(spark, tables), "return-orders"))


def monthly_sales_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's sales in every monthly report, and the change since the last."""
    return restatements.restatements(read_table(spark, tables, "order_feed"))
