"""Orders received from others: report tables, types worked out from values and
repairs of lost cells. The rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobs import job
from orderlens.operators import inference, repair, star
from orderlens.plans.orders import cleaned_feed
from orderlens.schema import FEED_SCHEMA


def test_report_tables_join_to_the_cleaned_orders(spark, tiny):
    clean = cleaned_feed(spark, tiny)
    got = job("publish_report_tables")(spark, tiny).cache()
    assert sorted(map(tuple, got.select(*clean.columns).collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    for name, columns in star.ORDER_DIMENSIONS.items():
        key = f"{name}_key"
        pairs = got.select(key, *columns).distinct().count()
        assert pairs == got.select(key).distinct().count() == got.select(*columns).distinct().count()
        assert got.where(F.col(key).isNull()).count() == 0


def test_types_follow_from_values(spark):
    rows = [(" 12", "1", "true", "2024-02-29T10:00:00Z", "", "1"), ("-3", "2.5", "FALSE", "2024-01-01 10:00", None, "x"), (None, "9223372036854775808", None, "", "", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    found = {r.column_name: (r.cells, r.strict_type, r.likely_type) for r in inference.infer_types(df, df.columns).collect()}
    assert found == {
        "a": (2, "bigint", "bigint"), "b": (3, "double", "double"), "c": (2, "boolean", "boolean"),
        "d": (2, "timestamp", "timestamp"), "e": (0, "string", "string"), "f": (2, "string", "string"),
    }
    typed = inference.apply_types(df, {c: t for c, (_, t, _) in found.items()})
    assert [t for _, t in typed.dtypes] == ["bigint", "double", "boolean", "timestamp_ntz", "string", "string"]
    assert typed.first()[:3] == (12, 1.0, True)


def test_repairs_take_only_certain_values(spark):
    lines = [
        {"customer_id": "1", "customer_name": "Unknown", "product_name": "Lamp", "city": "Oslo", "price": "$5.00", "datetime": "1972-02-29T10:00:00Z"},
        {"customer_id": "1", "customer_name": "B", "product_name": "Twin", "country": "", "city": "Both", "price": "$", "datetime": "1972-13-01 10:00"},
        {"customer_id": "1", "customer_name": "A", "product_id": "x", "product_name": "Lamp", "country": "SE", "datetime": "1985-06-01 00:00"},
        {"customer_id": "Unknown", "customer_name": "", "datetime": "1991-06-01 00:00"},
    ]
    feed = spark.createDataFrame([(str(i), *[ln.get(f.name) for f in FEED_SCHEMA.fields[1:17]]) for i, ln in enumerate(lines)], "order_id string, " + ", ".join(f"{f.name} string" for f in FEED_SCHEMA.fields[1:17]))
    feed = feed.withColumn("loaded_at", F.lit("2024-02-28 00:00:00").cast("timestamp_ntz"))
    catalog = spark.createDataFrame([(7, "Lamp"), (8, "Twin"), (9, "Twin")], "product_id bigint, product_name string")
    weights = spark.createDataFrame([("city", "NO", "Oslo"), ("city", "NO", "Both"), ("city", "SE", "Both")], "draw string, given string, value string")
    got = {r.order_id: r for r in repair.repair_feed(feed, catalog, weights).collect()}
    first = got["0"]
    assert (first.customer_name, first.product_id, first.country, first.price, first.datetime) == ("A", "7", "NO", "5.00", "2020-02-29T10:00:00Z")
    assert first.repaired_columns == ["customer_name", "product_id", "price", "datetime", "country"]
    assert (got["1"].repaired_columns, got["1"].price, got["1"].country) == (["price"], "", "")
    assert (got["2"].repaired_columns, got["2"].datetime) == (["datetime"], "2023-06-01 00:00")
    assert got["3"].repaired_columns == []
