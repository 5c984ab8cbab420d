"""The cleaner on hand-made rows: typing rules, completeness, and which
row survives each key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlens.functions.parse import payment_succeeded, to_integral, to_money, to_wall_clock
from orderlens.operators.cleaning import clean_orders, complete_rows, conform_columns, stage_counts
from orderlens.schema import BUSINESS_COLUMNS, NUMERIC_IDS, RAW_SCHEMA

# A made-up order used as the base of every golden row.
BASE = {
    "order_id": "1",
    "customer_id": "100",
    "customer_name": "Ann Lee",
    "product_id": "7",
    "product_name": "Kettle",
    "product_category": "appliances",
    "payment_type": "Credit Card",
    "qty": "20",
    "price": "399.80",
    "datetime": "2024-03-05T14:07:00.000Z",
    "country": "US",
    "city": "Austin",
    "ecommerce_website_name": "Etsy",
    "payment_txn_id": "9001",
    "payment_txn_success": "true",
    "failure_reason": None,
}

# Row n: the base row with order_id n and payment_txn_id 9000 + n, then a change.
CHANGES = {
    1: {},
    2: {"product_id": "Unknown"},
    3: {"product_id": ""},
    4: {"country": "Unknown"},
    5: {"customer_name": ""},
    6: {"price": "$399.80"},
    7: {"datetime": "1975-03-05T14:07:00+00:00"},
    8: {"price": "nan"},
    9: {"customer_id": "aB3dE5gH7j"},
    10: {"payment_txn_id": "2147483648"},
    11: {"qty": "20.7"},
    12: {"qty": "-5"},
    13: {"datetime": "2023-02-29 00:00:00"},
    14: {"datetime": "2024-03-05T09:07:00.000-05:00"},
    15: {"payment_txn_success": "false"},
    16: {"order_id": "1"},
    17: {"payment_txn_id": "9001"},
    18: {"payment_txn_id": "9016"},
    19: {"order_id": "2"},
}
KEPT = {1, 4, 7, 11, 12, 14, 15, 18, 19}


def golden_rows():
    rows = []
    for n, change in CHANGES.items():
        row = dict(BASE, order_id=str(n), payment_txn_id=str(9000 + n))
        row.update(change)
        rows.append(tuple(row[c] for c in BUSINESS_COLUMNS) + (n,))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    schema = StructType(list(RAW_SCHEMA.fields) + [StructField("case", IntegerType())])
    return spark.createDataFrame(golden_rows(), schema)


def test_golden_rows_survive_as_expected(golden):
    cleaned = clean_orders(golden.drop("case"), NUMERIC_IDS)
    kept = {(r.order_id, r.payment_txn_id) for r in cleaned.collect()}
    expected = set()
    for n in KEPT:
        oid = int(CHANGES[n].get("order_id", n))
        pid = int(CHANGES[n].get("payment_txn_id", 9000 + n))
        expected.add((oid, pid))
    assert kept == expected


def test_golden_values_are_typed(golden):
    cleaned = {r.payment_txn_id: r for r in clean_orders(golden.drop("case"), NUMERIC_IDS).collect()}
    assert cleaned[9011].qty == 20
    assert cleaned[9012].qty == -5
    assert cleaned[9014].datetime == dt.datetime(2024, 3, 5, 9, 7)
    assert cleaned[9007].datetime == dt.datetime(1975, 3, 5, 14, 7)
    assert cleaned[9001].price == Decimal("399.80")
    assert cleaned[9001].failure_reason is None
    assert cleaned[9004].country == "Unknown"


def test_stage_counts_of_golden_rows(golden):
    counts = {r.stage: (r.rows, r.dropped) for r in stage_counts(golden.drop("case"), NUMERIC_IDS).collect()}
    assert counts == {
        "input": (19, 0),
        "complete": (11, 8),
        "unique_order": (10, 1),
        "unique_payment": (9, 1),
    }


def test_result_does_not_depend_on_partitioning(spark, golden):
    one = clean_orders(golden.drop("case").repartition(1), NUMERIC_IDS).collect()
    many = clean_orders(golden.drop("case").repartition(7, "case"), NUMERIC_IDS).collect()
    assert sorted(one) == sorted(many)


def test_cleaning_is_idempotent(spark, golden):
    once = clean_orders(golden.drop("case"), NUMERIC_IDS)
    as_text = once.select(
        *[
            (F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c == "datetime" else F.col(c).cast("string")).alias(c)
            for c in BUSINESS_COLUMNS
        ]
    )
    twice = clean_orders(as_text, NUMERIC_IDS)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_missing_column_fails_and_extra_column_is_dropped(golden):
    with pytest.raises(Exception):
        conform_columns(golden.drop("city")).collect()
    assert conform_columns(golden).columns == list(BUSINESS_COLUMNS)


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), (" 7 ", 7), ("3.7", 3), ("3.", 3), ("-1", -1), ("+5", 5), ("1e3", None), ("0x1F", None),
     (".5", None), ("", None), ("Unknown", None), ("2147483648", None), (None, None)],
)
def test_integer_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(to_integral("x", NUMERIC_IDS["qty"].dataType)).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("399.80", Decimal("399.80")), ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), (" 5 ", Decimal("5.00")),
     ("$5.00", None), ("nan", None), ("1e3", None), ("", None)],
)
def test_money_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(to_money("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-03-05T14:07:00.000Z", dt.datetime(2024, 3, 5, 14, 7)),
     ("2024-03-05 14:07:00", dt.datetime(2024, 3, 5, 14, 7)),
     ("2024-03-05T09:07:00.000-05:00", dt.datetime(2024, 3, 5, 9, 7)),
     ("2024-03-05T23:07:00+09:00", dt.datetime(2024, 3, 5, 23, 7)),
     ("2023-02-29 00:00:00", None), ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
     ("2024-13-01 00:00:00", None), ("yesterday", None), (None, None)],
)
def test_datetime_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(to_wall_clock("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("true", True), ("True", True), (" Y ", True), ("1", True), ("false", False), ("N", False), ("0", False),
     ("maybe", None), (None, None)],
)
def test_payment_outcome_words(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(payment_succeeded("x")).first()[0]
    assert got == expected


def test_each_text_is_read_once(spark):
    plan = complete_rows(spark.createDataFrame([BASE], RAW_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(trim(order_id") == 1
