"""Every column of generated orders and every damaged cell, on the jobs' own results."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from orderlens.functions.parse import instant_to_utc_wall_clock
from orderlens.operators import faults, generation, weights
from orderlens.plans.synthetic import corrupt_orders, generate_orders
from orderlens.schema import BUSINESS_COLUMNS
from orderlens.sources.tables import materialize, read_table


def near(found: float, n: float, share: float) -> bool:
    """Within five standard errors of ``n`` draws with this chance."""
    return abs(found - n * share) <= 5 * (n * share * (1 - share)) ** 0.5


@pytest.fixture(scope="module")
def orders(spark, tiny):
    made = generate_orders(spark, tiny).withColumn("clock", instant_to_utc_wall_clock("datetime"))
    return made.collect()


def test_ids_are_even_letters_and_digits(orders):
    for column, length in (("customer_id", 10), ("payment_txn_id", 12)):
        ids = [r[column] for r in orders]
        assert all(re.fullmatch(f"[A-Za-z0-9]{{{length}}}", i) for i in ids) and len(set(ids)) == len(ids)
        for place in range(length):
            counts = Counter(i[place] for i in ids)
            assert len(counts) == 62 and all(near(n, len(ids), 1 / 62) for n in counts.values())
    assert sorted(r.order_id for r in orders) == list(range(1, len(orders) + 1))


def test_names_hold_a_first_and_a_last_name(orders):
    names = Counter(r.customer_name for r in orders)
    assert all(re.fullmatch(r"\w+ \w+", name) for name in names)
    for part in (0, 1):
        counts = Counter(r.customer_name.split()[part] for r in orders)
        assert all(near(n, len(orders), 1 / len(counts)) for n in counts.values())


def test_quantities_are_even_from_18_to_80(orders):
    counts = Counter(r.qty for r in orders)
    assert sorted(counts) == list(range(18, 81))
    assert all(near(n, len(orders), 1 / 63) for n in counts.values())


def test_price_is_unit_price_times_quantity(spark, tiny, orders):
    catalog = {r.product_id: r for r in read_table(spark, tiny, "catalog").collect()}
    for r in orders:
        product = catalog[r.product_id]
        assert round(r.price * 100) == product.unit_price * r.qty * 100 and r.price == round(r.price, 2)
        assert (r.product_name, r.product_category) == (product.product_name, product.category)


def test_seven_in_ten_payments_succeed_whatever_their_type(orders):
    total, good = (Counter(r.payment_type for r in orders if r.payment_txn_success or every) for every in (True, False))
    assert len(total) > 1 and all(near(good[kind], n, 0.7) for kind, n in total.items())
    assert all(r.payment_txn_success == (r.failure_reason == "") for r in orders)


def test_days_and_minutes_are_even(orders):
    def days(r):
        return ((r.clock.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - r.clock.replace(day=1)).days

    for day in range(1, 32):
        chances = [1 / days(r) for r in orders if days(r) >= day]
        found = sum(r.clock.day == day for r in orders)
        assert abs(found - sum(chances)) <= 5 * sum(p * (1 - p) for p in chances) ** 0.5
    minutes = Counter(r.clock.minute for r in orders)
    assert len(minutes) == 60 and all(near(n, len(orders), 1 / 60) for n in minutes.values())
    assert {r.clock.second for r in orders} == {0}


def test_damaged_cells_hold_what_their_fault_says(spark):
    tables = tables_dir("sf0.1")
    before = faults.text_form(read_table(spark, tables, "web_orders"))
    n, after = before.count(), materialize(corrupt_orders(spark, tables), "damaged-test")
    for column, every in (("product_id", 60), ("country", 150), ("customer_name", 300)):
        empty, unknown = after.agg(F.count_if(F.col(column) == ""), F.count_if(F.col(column) == "Unknown")).first()
        assert empty + unknown == round(n / every) and near(empty, empty + unknown, 0.3)

    was = before.groupBy("payment_txn_id").agg(F.min("datetime").alias("was"), F.min("price").alias("cost"))
    both = materialize(after.join(was, "payment_txn_id"), "damaged-test")
    prices = both.where("price <> cost").select("price", "cost").collect()
    assert len(prices) == round(n / 60) and all(r.price == f"${r.cost}" for r in prices)
    moved = both.where("datetime <> was").select("datetime", "was").collect()
    assert len(moved) == round(n / 150)
    years = Counter(int(r.datetime[:4]) for r in moved)
    assert set(years) <= set(range(1960, 1991)) and all(near(years[y], len(moved), 1 / 31) for y in range(1960, 1991))
    assert all(r.datetime[4:] == r.was[4:] or (r.was[5:10], r.datetime[4:]) == ("02-29", f"-02-28{r.was[10:]}") for r in moved)


def test_leap_days_move_to_the_last_of_february(spark):
    """Made-up rows, all of 29 February, each of which gets another year."""
    cells = [F.lit("2024-02-29T23:59:00" if c == "datetime" else "x").alias(c) for c in BUSINESS_COLUMNS]
    staged = spark.range(400).select(F.col("id").alias(faults.ROW_ID), *cells)
    damaged, counts = faults.corrupt(spark, staged, 400, passes=[("datetime", 1, "old_year")])
    found = Counter(r.datetime for r in damaged.select("datetime").collect())
    leap = {y for y in range(1960, 1991) if y % 4 == 0}
    assert set(found) == {f"{y}-02-{29 if y in leap else 28}T23:59:00" for y in range(1960, 1991)}
    assert tuple(counts.first()) == (0, 0)


def test_country_chances_follow_from_categories(spark):
    """Two categories, drawn 3 to 1; countries weigh 1 to 1 but for their affinities."""
    rows = [("category", None, "a", 3), ("category", None, "b", 1), ("country", None, "X", 1), ("country", None, "Y", 1), ("country", None, "Z", 1)]
    rows += [("country_affinity", "a", "X", 9), ("country_affinity", "a", "Y", 1), ("country_affinity", "b", "X", 1), ("country_affinity", "b", "Y", 4)]
    found = {(r.draw, r.given, r.value): r.p for r in weights.draw_chances(spark.createDataFrame(rows, "draw string, given string, value string, weight bigint")).collect()}
    within = {("a", "X"): 0.9, ("a", "Y"): 0.1, ("b", "X"): 0.2, ("b", "Y"): 0.8}
    expected = {("category", None, "a"): 0.75, ("category", None, "b"): 0.25, **{("country_given_category", g, v): p for (g, v), p in within.items()}}
    expected |= {("country", None, "X"): 0.75 * 0.9 + 0.25 * 0.2, ("country", None, "Y"): 0.75 * 0.1 + 0.25 * 0.8, ("country", None, "Z"): 0.0}
    assert found == pytest.approx(expected)

    orders = spark.createDataFrame([("a", "X")] * 60 + [("b", "Y")] * 40, "product_category string, country string")
    rest = [F.lit("-").alias(c) for c in ("payment_type", "ecommerce_website_name", "city", "failure_reason")]
    fit = weights.weight_fit(orders.select("*", *rest), spark.createDataFrame(rows, "draw string, given string, value string, weight bigint"), F.lit(dt.datetime(2024, 1, 1)), F.lit(False))
    got = {r.value: (r.observed, r.expected, r.z) for r in fit.where("draw = 'country'").collect()}
    assert got["X"] == pytest.approx((60, 72.5, -12.5 / (100 * 0.725 * 0.275) ** 0.5)) and got["Z"] == (0, 0.0, None)


def test_generation_rejects_a_category_without_products(spark, tiny):
    catalog = read_table(spark, tiny, "catalog")
    gone = catalog.select("category").where("category IS NOT NULL").orderBy("category").first().category
    with pytest.raises(ValueError, match="no usable catalog row"):
        generation.generate_orders(spark, catalog.where(F.col("category") != gone), read_table(spark, tiny, "draw_weights"), 10)
