"""CSV round trips keep awkward text, NULLs and exact values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobs import job
from orderlens.operators.faults import text_form
from orderlens.plans.orders import cleaned_feed
from orderlens.plans.synthetic import corrupt_orders, trend_round_trip
from orderlens.schema import BUSINESS_COLUMNS, NUMERIC_IDS
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.tables import fresh_dir, read_table

# Made-up orders with commas, quotes, padding, non-ASCII text, line breaks, an
# empty string and NULLs.
ROWS = [
    (1, 10, 'Zoë "Z" Øster', 5, "Mug, large", "home & kitchen", "Credit Card", 2, Decimal("10.50"),
     dt.datetime(2024, 2, 29, 1, 2), "DE", "Düsseldorf", "Shop", 501, "false", "Limit reached, try another card"),
    (2, 11, "  padded  ", 6, "", "toys & games ", "Gift Card", 1, Decimal("0.01"),
     dt.datetime(1972, 1, 1, 0, 0), "JP", "Tokyo", "Shop", 502, "true", None),
    (3, 12, 'two\nlines, "one\r\nquoted"', 7, "\r", "\n", "a\rb", 3, Decimal("1.00"),
     dt.datetime(2024, 1, 1, 0, 0), "JP", "ends in one\n", "\r\n\r\n", 503, '"\n"', "\\\n"),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(ROWS, NUMERIC_IDS)
    path = fresh_dir(spark, "test_csv") + "/orders"
    write_csv(df, path)
    write_csv(df, path)  # replacing gives the same result as writing once
    back = read_csv(spark, path, NUMERIC_IDS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_reordered_header_fails(spark):
    df = spark.createDataFrame(ROWS, NUMERIC_IDS)
    path = fresh_dir(spark, "test_csv") + "/orders"
    cols = list(reversed(NUMERIC_IDS.names))
    write_csv(df.select(*cols), path)
    with pytest.raises(Exception):
        read_csv(spark, path, NUMERIC_IDS).collect()


def test_append_adds_rows(spark):
    df = spark.createDataFrame(ROWS, NUMERIC_IDS)
    path = fresh_dir(spark, "test_csv") + "/orders"
    write_csv(df, path, mode="append")
    write_csv(df, path, mode="append")
    assert read_csv(spark, path, NUMERIC_IDS).count() == 2 * len(ROWS)


@pytest.fixture(scope="module")
def broken_lines(spark, tiny):
    """The smallest tables with line breaks and quotes in every buyer's and product's name."""
    path = fresh_dir(spark, "broken-lines")
    for name in ("order_feed", "web_orders", "catalog", "draw_weights"):
        table = read_table(spark, tiny, name)
        for column in {"customer_name", "product_name"} & set(table.columns):
            table = table.withColumn(column, F.concat(column, F.lit('\r\nsecond "line",\nthird\r')))
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_export_keeps_line_breaks(spark, broken_lines):
    back, clean = job("export_orders_csv")(spark, broken_lines), cleaned_feed(spark, broken_lines)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    assert back.where(r"customer_name LIKE '%\r\nsecond \"line\",\nthird\r'").count() == clean.count() > 1000


def test_types_are_inferred_from_a_feed_with_line_breaks(spark, tiny, broken_lines):
    found, usual = (sorted(map(tuple, job("infer_feed_schema")(spark, t).collect())) for t in (broken_lines, tiny))
    assert [(r[0], *r[-2:]) for r in found] == [(r[0], *r[-2:]) for r in usual] and len(found) == len(BUSINESS_COLUMNS)


def test_faulty_orders_keep_line_breaks(spark, broken_lines):
    back = corrupt_orders(spark, broken_lines)
    text = text_form(read_table(spark, broken_lines, "web_orders"))
    untouched = ["order_id", "customer_id", "product_name", "city", "payment_txn_id"]
    assert back.select(untouched).exceptAll(text.select(untouched)).count() == 0 and back.count() == text.count()


def test_trends_come_back_through_names_with_line_breaks(spark, broken_lines):
    found = trend_round_trip(spark, broken_lines).where("expected >= 20").collect()
    assert {"category", "country", "month", "hour"} <= {r.draw for r in found}
    assert [r for r in found if not r.recovered] == []
