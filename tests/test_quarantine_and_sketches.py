"""Laws of the quarantine split, the stage counts and the sketches, checked
on the tables themselves against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import cleaning, quarantine, sampling
from orderlens.schema import BUSINESS_COLUMNS, NUMERIC_IDS
from orderlens.sources.tables import fresh_dir, read_table


def test_quarantine_plus_clean_is_the_feed(spark, odd):
    feed = read_table(spark, odd, "order_feed")
    kept, held = quarantine.split_feed(spark, feed, fresh_dir(spark, "test_quarantine"))
    total = feed.count()
    assert kept.count() + held.count() == total
    expected = cleaning.clean_orders(feed, NUMERIC_IDS)
    assert sorted(kept.collect()) == sorted(expected.collect())
    counts = {r.stage: r.rows for r in cleaning.stage_counts(feed).collect()}
    by_reason = {r.reason: r["count"] for r in held.groupBy("reason").count().collect()}
    assert by_reason.get("incomplete", 0) == counts["input"] - counts["complete"]
    assert by_reason.get("duplicate_order", 0) == counts["complete"] - counts["unique_order"]
    assert by_reason.get("duplicate_payment", 0) == counts["unique_order"] - counts["unique_payment"]
    bad = held.where("reason = 'incomplete'").where(F.size("bad_columns") == 0).count()
    assert bad == 0


def test_distinct_estimates_within_five_percent(spark, tiny):
    orders = cleaning.clean_orders(read_table(spark, tiny, "order_feed"))
    est = {r.column_name: r.distinct_estimate for r in sampling.approx_cardinality(orders).collect()}
    exact = orders.agg(*[F.count_distinct(c).alias(c) for c in BUSINESS_COLUMNS]).first().asDict()
    for c in BUSINESS_COLUMNS:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c], c


def test_quantiles_within_rank_bound(spark, tiny):
    orders = cleaning.clean_orders(read_table(spark, tiny, "order_feed"))
    q = {r.product_category: r for r in sampling.approx_quantiles_by(orders, ["product_category"], "price").collect()}
    prices = {}
    for r in orders.select("product_category", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r.product_category, []).append(r.p)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(q[cat], name)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= frac * n <= hi + 0.01 * n + 1, (cat, name)


def test_heavy_hitters_cover_the_bound(spark, tiny):
    orders = cleaning.clean_orders(read_table(spark, tiny, "order_feed"))
    total = orders.agg(F.sum("qty")).first()[0]
    exact = {r.product_id: r.u for r in orders.groupBy("product_id").agg(F.sum("qty").alias("u")).collect()}
    got = {r.product_id: r.est_units for r in sampling.heavy_hitters(orders, "product_id", "qty").collect()}
    for pid, u in exact.items():
        if u >= 0.01 * total:
            assert pid in got and abs(got[pid] - u) <= 0.001 * total
        if u < 0.005 * total:
            assert pid not in got


def test_hash_sample_is_partition_independent(spark, tiny):
    orders = cleaning.clean_orders(read_table(spark, tiny, "order_feed"))
    a = sampling.hash_sample(orders.repartition(1), "order_id", 0.01).select("order_id").collect()
    b = sampling.hash_sample(orders.repartition(5), "order_id", 0.01).select("order_id").collect()
    assert sorted(a) == sorted(b)
