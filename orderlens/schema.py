"""Column names and schemas of the order tables.

The order table has sixteen business columns in a fixed order. Raw feeds carry
them as text, plus the delivering file and its delivery time. Two typed
schemas exist: ``NUMERIC_IDS`` for feeds whose customer and payment ids are
numbers, and ``TEXT_IDS`` for generated orders whose ids are random
alphanumerics.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The sixteen business columns, in schema order.
BUSINESS_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "price",
    "datetime",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
)

# Lineage columns a raw feed row carries besides the business columns.
SOURCE_COLUMNS = ("src_file", "loaded_at")
FEED_COLUMNS = BUSINESS_COLUMNS + SOURCE_COLUMNS

# Every business column but failure_reason must be present in a clean row.
OPTIONAL_COLUMNS = ("failure_reason",)
REQUIRED_COLUMNS = tuple(c for c in BUSINESS_COLUMNS if c not in OPTIONAL_COLUMNS)

# Deduplication keys, applied in this order.
ORDER_KEY = "order_id"
PAYMENT_KEY = "payment_txn_id"
DEDUP_KEYS = (ORDER_KEY, PAYMENT_KEY)

MONEY = DecimalType(18, 2)
REVENUE = DecimalType(28, 2)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in BUSINESS_COLUMNS])
FEED_SCHEMA = StructType(
    list(RAW_SCHEMA.fields)
    + [StructField("src_file", StringType(), True), StructField("loaded_at", TimestampNTZType(), True)]
)


def _typed(customer_id, payment_txn_id) -> StructType:
    types = {
        "order_id": LongType(),
        "customer_id": customer_id,
        "customer_name": StringType(),
        "product_id": LongType(),
        "product_name": StringType(),
        "product_category": StringType(),
        "payment_type": StringType(),
        "qty": IntegerType(),
        "price": MONEY,
        "datetime": TimestampNTZType(),
        "country": StringType(),
        "city": StringType(),
        "ecommerce_website_name": StringType(),
        "payment_txn_id": payment_txn_id,
        "payment_txn_success": StringType(),
        "failure_reason": StringType(),
    }
    return StructType([StructField(c, types[c], True) for c in BUSINESS_COLUMNS])


NUMERIC_IDS = _typed(IntegerType(), IntegerType())
TEXT_IDS = _typed(StringType(), StringType())

# Low-cardinality columns whose domain is worth reviewing by eye.
DOMAIN_COLUMNS = (
    "country",
    "product_category",
    "payment_type",
    "ecommerce_website_name",
    "failure_reason",
    "payment_txn_success",
)
