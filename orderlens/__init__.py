"""orderlens: e-commerce order analytics on Spark.

Generate seeded synthetic orders, inject controlled faults, clean raw text
feeds into typed key-unique tables, profile and check them, and answer the
sales questions (top categories, seasonality, busiest places and times),
overall and per country. Every operator is a DataFrame -> DataFrame (or
Column -> Column) function built from Spark's own functions.
"""

from orderlens.schema import (
    BUSINESS_COLUMNS,
    FEED_COLUMNS,
    NUMERIC_IDS,
    RAW_SCHEMA,
    REQUIRED_COLUMNS,
    TEXT_IDS,
)

__all__ = [
    "BUSINESS_COLUMNS",
    "FEED_COLUMNS",
    "NUMERIC_IDS",
    "RAW_SCHEMA",
    "REQUIRED_COLUMNS",
    "TEXT_IDS",
]
