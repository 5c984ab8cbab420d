"""Files that arrive in parts: loading them resumes after a stop, and streamed
results equal those of one batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.functions.predicates import any_dirty
from orderlens.operators import ingest, linking
from orderlens.plans.orders import cleaned_feed
from orderlens.plans.synthetic import trend_round_trip
from orderlens.schema import BUSINESS_COLUMNS, FEED_SCHEMA, NUMERIC_IDS
from orderlens.sources.tables import fresh_dir, output_dir, read_table
from orderlens.streaming import jobs
from orderlens.streaming.incremental import clean_table, new_survivors, run_clean_pipeline
from orderlens.streaming.state import BATCH, CHANGE, current, read_changes


def test_loading_resumes_after_a_stop(spark):
    files = {"late": 3, "early": 1, "short": 2, "tie-b": 2, "tie-a": 2}
    listed = [(f, day, BUSINESS_COLUMNS[1:] if f == "short" else [*BUSINESS_COLUMNS, "more"]) for f, day in files.items()]
    manifest = spark.createDataFrame(listed, "file_name string, day int, header array<string>").selectExpr("file_name", "header", "make_timestamp_ntz(2024, 1, day, 0, 0, 0) AS delivered_at")
    rows = [(f, str(i)) for f in [*files, "unlisted"] for i in (1, 1, 2)]
    feed = spark.createDataFrame(rows, "src_file string, order_id string")
    feed = feed.select(*(F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA))
    root = fresh_dir(spark, "ingest-test")

    assert ingest.raw_table(spark, root).count() == 0
    assert ingest.load_next(manifest, feed, root, 2) == 2
    assert {r.file_name for r in ingest.ledger(spark, root).collect()} == {"early", "tie-a"}
    feed.where("src_file = 'tie-b'").write.parquet(f"{root}/raw/load=run-stopped")  # written, but never entered
    for _ in range(2):
        got = ingest.ingest(manifest, feed, root, 1)
        assert sorted(got.collect(), key=str) == sorted(feed.where("src_file NOT IN ('short', 'unlisted')").collect(), key=str)
        assert ingest.ledger(spark, root).count() == 4
        why = {r.file_name: (r.reason, r.missing_columns) for r in ingest.rejected(spark, root).collect()}
        assert why == {"short": ("missing columns", [BUSINESS_COLUMNS[0]]), "unlisted": ("not in the manifest", [])}
        assert ingest.rejected(spark, root).count() == 2


def test_streams_resume_and_equal_the_batch(spark, tiny):
    feed, root = read_table(spark, tiny, "order_feed"), fresh_dir(spark, "restart-test")
    views = [jobs.hourly_view(), jobs.monthly_view(), jobs.failures_view(), jobs.country_category_view()]
    before = F.col("loaded_at") < F.lit("2023-06-01 00:00:00").cast("timestamp_ntz")
    states = []
    for part in (feed.where(before), feed.where(~before)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        state = jobs.run_cleaning(spark, f"{root}/landing", f"{root}/job", views)
        states.append((read_changes(spark, f"{state}/clean", NUMERIC_IDS).agg(F.max(BATCH)).first()[0], clean_table(spark, state)))
    assert [batch for batch, _ in states] == [0, 1]

    clean = cleaned_feed(spark, tiny).cache()
    marked = [tuple(r) for r in jobs.by_run(states[0][1], states[1][1]).collect()]
    first = {tuple(r) for r in states[0][1].collect()}
    assert sorted((r[:-1] for r in marked), key=str) == sorted(map(tuple, clean.collect()), key=str)
    assert all((r[-1] == 1) == (r[:-1] in first) for r in marked) and {r[-1] for r in marked} == {1, 2}
    for view in views:
        keys = [value.alias(name) for name, value in view.keys.items()]
        expected = clean.select(*keys, *(m.alias(n) for n, m in view.measures.items())).groupBy(*view.keys).agg(*(F.sum(m).alias(m) for m in view.measures))
        assert sorted(map(tuple, view.totals(spark, state).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_planted_trends_come_back_despite_faults(spark, tiny):
    found = trend_round_trip(spark, tiny).where("expected >= 20").collect()
    assert {"category", "year", "month", "hour"} <= {r.draw for r in found}
    assert [r for r in found if not r.recovered] == []


def test_replayed_batch_changes_nothing(spark, tiny):
    """A stop after a batch was stored, but before its progress was, repeats it."""
    feed, state = read_table(spark, tiny, "order_feed"), fresh_dir(spark, "replay-test")
    view = jobs.monthly_view()
    clean = run_clean_pipeline(state, [view])
    for batch, odd in ((0, 0), (1, 1), (1, 1)):
        clean(feed.where(F.pmod(F.xxhash64("order_id", "payment_txn_id"), F.lit(2)) == odd), batch)
    expected = cleaned_feed(spark, tiny)
    assert sorted(map(tuple, clean_table(spark, state).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert view.totals(spark, state).agg(F.sum("orders")).first()[0] == expected.count()


def order_changes(spark, rows):
    """Made-up changes of orders: order id, payment id, units, change, batch."""
    given = spark.createDataFrame(rows, f"order_id bigint, payment_txn_id int, qty int, {CHANGE} int, {BATCH} bigint")
    typed = (F.col(f.name) if f.name in given.columns else F.lit("1").try_cast(f.dataType).alias(f.name) for f in NUMERIC_IDS)
    return given.select(*typed, CHANGE, BATCH)


def test_repeated_changes_count_once_in_sums(spark):
    view, state = jobs.country_category_view(), fresh_dir(spark, "repeated-changes-test")
    rows = [(1, 5, 2, 1, 0), (2, 6, 2, 1, 0), (3, 7, 4, 1, 0), (3, 7, 1, -1, 0)]
    view.apply(state, order_changes(spark, rows + rows), 0)
    assert [(r.orders, r.units) for r in view.totals(spark, state).collect()] == [(2, 7)]


def test_survivors_follow_the_winners_of_their_payment(spark):
    stored = order_changes(spark, [(1, 5, 1, 1, 0), (2, 5, 1, 1, 0), (3, 6, 1, 1, 0), (4, 7, 1, 1, 0), (9, 8, 1, 1, 0)])
    # Order 1 moves to payment 4, order 3 changes its units, order 5 loses to order 4.
    moved = order_changes(spark, [(1, 5, 1, -1, 1), (1, 4, 1, 1, 1), (3, 6, 1, -1, 1), (3, 6, 2, 1, 1), (5, 7, 1, 1, 1)])
    changed = new_survivors(stored, moved)
    got = sorted(tuple(r) for r in changed.select("order_id", "payment_txn_id", "qty", CHANGE).collect())
    assert got == [(1, 4, 1, 1), (1, 5, 1, -1), (2, 5, 1, 1), (3, 6, 1, -1), (3, 6, 2, 1)]
    # Only stored rows are grouped, not the whole batch.
    assert changed._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_merging_a_batch_adds_only_changed_rows(spark):
    path, schema = fresh_dir(spark, "merge-test"), "order_id bigint, city string"
    first = spark.createDataFrame([(i, "Oslo") for i in range(64)], schema)
    batch = spark.createDataFrame([(3, "Oslo"), (17, "Rome"), (80, None)], schema)
    assert linking.merge_into(path, first).count() == 64
    assert sorted(map(tuple, linking.merge_into(path, batch).collect())) == [(17, "Oslo", -1), (17, "Rome", 1), (80, None, 1)]
    assert linking.merge_into(path, batch).count() == 0
    got = {r.order_id: r.city for r in current(read_changes(spark, path, first.schema)).collect()}
    assert got == {i: "Oslo" for i in range(64)} | {17: "Rome", 80: None}


def test_dirty_rate_counts_files_that_arrive_in_parts(spark, tiny):
    feed, root = read_table(spark, tiny, "order_feed"), fresh_dir(spark, "dirty-test")
    early = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    for part in (feed.where(early), feed.where(F.coalesce(~early, F.lit(True)))):
        part.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = jobs.dirty_rate_by_file(spark, f"{root}/landing", f"{root}/job")
    expected = feed.groupBy("src_file").agg(F.count("*"), F.count_if(any_dirty(BUSINESS_COLUMNS)))
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted(map(tuple, expected.collect()))


def land_small_files(spark, tables) -> str:
    """A folder to which the feed came in twelve small files."""
    path = f"{fresh_dir(spark, 'small-files-test')}/landing"
    read_table(spark, tables, "order_feed").repartition(12).write.parquet(path)
    return path


def test_small_files_share_a_batch_of_dirty_rates(spark, tiny):
    source, job = land_small_files(spark, tiny), fresh_dir(spark, "small-files-job")
    got = jobs.dirty_rate_by_file(spark, source, job)
    assert got.agg(F.sum("rows")).first()[0] == read_table(spark, tiny, "order_feed").count()
    assert spark.read.parquet(f"{job}/state/counts_by_file").select(BATCH).distinct().count() == 1


@pytest.mark.parametrize("job", [jobs.incremental_monthly_category_sales, jobs.stream_clean_orders, jobs.stream_hourly_sales, jobs.stream_payment_failure_rate, jobs.stream_top_category_by_country])
def test_small_files_share_a_batch_of_cleaning(spark, tiny, job):
    source, folder = land_small_files(spark, tiny), fresh_dir(spark, "small-files-job")
    assert job(spark, source, folder).count() > 0
    assert spark.read.parquet(f"{folder}/state/clean").select(BATCH).distinct().count() == 1


@pytest.mark.parametrize("job", [jobs.stream_clean_orders, jobs.incremental_monthly_category_sales, jobs.stream_hourly_sales, jobs.stream_payment_failure_rate, jobs.stream_top_category_by_country])
def test_cleaning_stores_only_changes(spark, tiny, job):
    """Rows aren't written to files of their own between the steps of a batch."""
    source, folder = land_small_files(spark, tiny), fresh_dir(spark, "changes-test")
    shared = Path(output_dir(spark, "").removeprefix("file:"))
    before = set(shared.glob("*/run-*"))
    assert job(spark, source, folder).count() > 0
    assert {path.parent.name for path in set(shared.glob("*/run-*")) - before} == {"changes-test"}


def test_rows_are_marked_by_run_in_one_pass(spark):
    schema = "order_id bigint, city string"
    before = spark.createDataFrame([(1, None), (2, "Oslo"), (3, "Rome")], schema)
    after = spark.createDataFrame([(1, None), (2, "Bergen"), (4, None)], schema)
    marked = jobs.by_run(before, after)
    assert sorted(map(tuple, marked.collect()), key=str) == [(1, None, 1), (2, "Bergen", 2), (4, None, 2)]
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_first_merge_stores_its_batch_once(spark):
    """An empty table has no rows to compare the batch with."""
    changed = linking.merge_into(fresh_dir(spark, "first-merge-test"), spark.range(5).withColumnRenamed("id", "order_id"))
    assert changed.count() == 5 and all("first-merge-test" in file for file in changed.inputFiles())
