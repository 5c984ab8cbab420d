"""Generated orders follow their weights, faults hit exact numbers of cells, and
lookalikes show the trends of the orders they were learnt from."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from orderlens.functions.parse import instant_to_utc_wall_clock
from orderlens.operators import cleaning, faults, generation, lookalike, weights
from orderlens.operators.generation import with_random_ids
from orderlens.schema import BUSINESS_COLUMNS, TEXT_IDS
from orderlens.sources.tables import materialize, read_table


def _tables(spark, tiny):
    draws = read_table(spark, tiny, "draw_weights")
    orders = generation.generate_orders(spark, read_table(spark, tiny, "catalog"), draws, 20_000, seed=5)
    return draws, materialize(orders, "generated-test")


def test_generated_orders_follow_the_weights_and_faults_are_exact(spark, tiny):
    draws, orders = _tables(spark, tiny)
    fit = weights.weight_fit(orders, draws, instant_to_utc_wall_clock("datetime"), ~F.col("payment_txn_success"))
    far = fit.where("expected >= 100 AND abs(z) > 5").collect()
    assert far == []
    for draw, given, value in (("city", "country", "city"), ("failure_reason", "payment_type", "failure_reason")):
        allowed = {(r.given, r.value) for r in draws.where(F.col("draw") == draw).collect()}
        assert {tuple(r) for r in orders.where(F.col(value) != "").select(given, value).distinct().collect()} <= allowed
    assert orders.where("payment_txn_success != (failure_reason = '')").count() == 0

    staged = materialize(faults.text_form(orders).withColumn(faults.ROW_ID, F.monotonically_increasing_id()), "staged-test")
    damaged, counts = faults.corrupt(spark, staged, 20_000)
    both = damaged.alias("new").join(staged.alias("old"), "order_id")
    changed = both.agg(*[F.count_if(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))).alias(c) for c in BUSINESS_COLUMNS[1:]]).first().asDict()
    assert {c: n for c, n in changed.items() if n} == {"product_id": 333, "country": 133, "customer_name": 67, "price": 333, "datetime": 133}
    steps = list(counts.first())
    assert steps[0] == 0 and steps == sorted(steps)


def test_lookalikes_share_trends_but_no_ids(spark, tiny):
    _, orders = _tables(spark, tiny)
    real = materialize(cleaning.clean_generated_orders(orders), "lookalike-test")
    results = []
    for partitions in (3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(materialize(lookalike.generate_lookalikes(real), "lookalike-test"))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
    new = results[0]
    assert new.exceptAll(results[1]).count() == 0
    assert new.agg(F.count("*"), F.count_distinct("order_id"), F.min("order_id"), F.max("order_id")).first()[:] == (real.count(), real.count(), 1, real.count())
    for key in ("customer_id", "payment_txn_id"):
        assert new.join(real, key, "left_semi").count() == 0

    learned = lookalike.learned_weights(real).where("draw != 'country'")
    typed = new.withColumn("payment_txn_success", F.col("payment_txn_success").cast("string")).withColumn("datetime", instant_to_utc_wall_clock("datetime"))
    fit = weights.weight_fit(typed, learned, F.col("datetime"), F.col("failure_reason") != "")
    checked = fit.where("draw != 'failed' AND expected >= 100").collect()
    assert len(checked) > 50 and [r for r in checked if abs(r.z) > 5] == []
    rates = [df.groupBy().agg(F.avg((F.col("payment_txn_success").cast("string") == "false").cast("int"))).first()[0] for df in (real, new)]
    assert abs(rates[0] - rates[1]) < 0.03


def test_generated_typing_and_fitted_weights_on_made_up_rows(spark):
    at = F.timestamp_seconds(F.lit(int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())))
    row = {"customer_id": "aB3", "customer_name": "N", "product_name": "P", "product_category": "Toys", "payment_type": "Card", "country": "NO", "city": "Oslo", "ecommerce_website_name": "w"}
    base = spark.range(1, 5).select(
        F.when(F.col("id") == 2, 1).otherwise(F.col("id")).alias("order_id"), *[F.lit(v).alias(c) for c, v in row.items()], F.lit(7).cast("bigint").alias("product_id"),
        F.when(F.col("id") == 3, 2**40).otherwise(2).cast("bigint").alias("qty"), F.lit(2.5).alias("price"), at.alias("datetime"),
        F.concat(F.lit("t"), "id").alias("payment_txn_id"), (F.col("id") == 1).alias("payment_txn_success"), F.when(F.col("id") == 1, "").otherwise("late").alias("failure_reason"),
    )
    clean = cleaning.clean_generated_orders(base)
    assert clean.columns == TEXT_IDS.names
    rows = {r.order_id: r for r in clean.collect()}
    assert set(rows) == {1, 4} and rows[1].payment_txn_id == "t1" and rows[1].failure_reason is None
    assert rows[4].datetime == dt.datetime(2024, 3, 10, 2, 30) and str(rows[4].price) == "2.50"
    found = {(r.draw, r.given, r.value): r.weight for r in weights.fit_weights(clean, F.col("datetime")).collect()}
    assert found[("hour", "NO", "2")] == found[("city", "NO", "Oslo")] == 2 and found[("failure_reason", "Card", "late")] == 1


def test_random_ids_have_code_that_the_jvm_compiles(spark, capsys):
    """It leaves methods of more than 8,000 bytes uncompiled."""
    with_random_ids(spark.range(9).withColumnRenamed("id", "order_id"), 1).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert len(sizes) == 2 and max(sizes) < 8000
