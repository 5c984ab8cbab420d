"""Generation from a large catalog, links over long chains, clocks in a zone
with daylight saving, and the report against single answers."""

from __future__ import annotations

from jobs import job
from orderlens.functions.parse import truncated_clock, wall_clock_text
from orderlens.operators import generation, linking
from orderlens.sources.tables import read_table


def test_large_catalog_gives_every_order_once(spark, tiny):
    weights = read_table(spark, tiny, "draw_weights")
    names = [r.value for r in weights.where("draw = 'category'").select("value").collect()]
    category = f"element_at(array({', '.join(map(repr, names))}), cast(id % {len(names)} + 1 as int))"
    catalog = spark.range(300_000).selectExpr("id AS product_id", "concat('product ', id) AS product_name", f"{category} AS category", "cast(5 as decimal(12,2)) AS unit_price")
    results = []
    for partitions, coalesce in ((4, "true"), (64, "false")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            orders = generation.generate_orders(spark, catalog, weights, 20_000)
            results.append(sorted(tuple(r) for r in orders.select("order_id", "product_id", "country", "city", "price").collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r[0] for r in results[0]] == list(range(1, 20_001))
    assert results[0] == results[1]


def test_links_over_a_chain_and_a_common_id(spark):
    chain = [(i, i + k) for i in range(1, 501) for k in (0, 1)]
    hub = [(10_000 + i, 77_777) for i in range(600)]
    rows = linking.linked_groups(spark.createDataFrame(chain + hub + hub[:5] + [(5, 900_001)], "order_id bigint, payment_txn_id bigint")).collect()
    groups = {r.group_id: r.group_size for r in rows}
    assert len(rows) == len({(r.order_id, r.payment_txn_id) for r in rows}) == len(chain) + 601
    assert groups == {1: len(chain) + 1, 10_000: 600}


def test_clock_does_not_depend_on_the_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS c").select(wall_clock_text("c"), truncated_clock("c", True).cast("string"), truncated_clock("c", False).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10 02:30:00", "2024-03-10 02:00:00", "2024-03-10 00:00:00")


def test_report_holds_the_single_answers(spark, tiny):
    report = job("sales_report")(spark, tiny).collect()
    months = {(r.item, r.units) for r in report if r.question == "popularity_by_month" and r.country is None}
    single = job("category_popularity_by_month")(spark, tiny).collect()
    assert months == {(f"{r.product_category} month {r.month}", r.units) for r in single}
    assert sum(r.question == "top_location" for r in report) == job("top_locations")(spark, tiny).count()
