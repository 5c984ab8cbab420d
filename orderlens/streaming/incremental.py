"""Incremental cleaning and aggregate maintenance for arriving order files.

The cleaner keeps two tables of changes: ``winners`` (per order id, the best
complete row seen so far) and ``clean`` (per payment id, the best of the winners:
the same survivors the batch cleaner picks). A new batch looks up only the
winners that share an order or payment id with it, and adds what it changed.
Sums and counts downstream are kept as one small table of differences per batch,
inserted rows less deleted ones, so a later row that replaces an earlier winner
corrects every aggregate it reached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import complete_rows, keep_first, survivor_columns, survivor_order
from orderlens.schema import NUMERIC_IDS, ORDER_KEY, PAYMENT_KEY, REVENUE
from orderlens.streaming.state import BATCH, CHANGE, append, current, read, read_changes


def new_winners(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The changes of the winners that raw feed rows bring. ``stored`` holds all
    earlier changes. An order's winner is only ever replaced by a better row, so the
    best row that was ever stored for it is its winner."""

    def best(df: DataFrame) -> DataFrame:
        return keep_first(df, ORDER_KEY, survivor_order(NUMERIC_IDS.names, ORDER_KEY))

    def rank(row: str) -> Column:
        cells = [F.col(row)[c] for c in survivor_columns(NUMERIC_IDS.names, ORDER_KEY)]
        return F.struct(*[part for cell in cells for part in (cell.isNull(), cell)])

    new, old = (
        best(df).select(ORDER_KEY, F.struct(*NUMERIC_IDS.names, F.lit(change).alias(CHANGE)).alias(side))
        for df, change, side in ((complete_rows(raw, NUMERIC_IDS), 1, "new"), (stored.where(F.col(CHANGE) > 0), -1, "old"))
    )
    better = new.join(old, ORDER_KEY, "left").where(F.col("old").isNull() | (rank("new") < rank("old")))
    return better.select(F.inline(F.array_compact(F.array("new", "old"))))


def new_survivors(stored: DataFrame, moved: DataFrame) -> DataFrame:
    """The changes of the cleaned table that follow from those of the winners: of a
    payment's winners, the one with the least order id is in the table."""
    columns = NUMERIC_IDS.names
    met = current(stored.join(moved.select(PAYMENT_KEY), PAYMENT_KEY, "left_semi").select(*stored.columns))
    rows = met.withColumn(CHANGE, F.lit(0)).unionByName(moved.select(*columns, CHANGE)).repartition(PAYMENT_KEY)
    # A stored winner stays one unless the batch deletes it; deleted rows are among the
    # stored ones. Both windows use one sort, and whole rows are never grouped.
    lost = F.min(CHANGE).over(Window.partitionBy(PAYMENT_KEY, ORDER_KEY)) < 0
    each = rows.select(*columns, (F.col(CHANGE) == 0).alias("was"), ((F.col(CHANGE) > 0) | ((F.col(CHANGE) == 0) & ~lost)).alias("now"))

    def survives(when: str) -> Column:
        least = F.min(F.when(F.col(when), F.col(ORDER_KEY))).over(Window.partitionBy(PAYMENT_KEY))
        return (F.col(when) & (F.col(ORDER_KEY) == least)).cast("int")

    return each.select(*columns, (survives("now") - survives("was")).alias(CHANGE)).where(F.col(CHANGE) != 0)


def clean_batch(state: str, raw: DataFrame, batch_id: int) -> DataFrame:
    """Fold raw feed rows into the cleaned state and return the changes of the
    cleaned table. A replayed batch has added the same changes before, so they
    come repeated."""

    def added(table: str, rows: DataFrame) -> DataFrame:
        append(rows, f"{state}/{table}", batch_id)
        return read_changes(rows.sparkSession, f"{state}/{table}", NUMERIC_IDS).where(F.col(BATCH) == batch_id)

    stored = read_changes(raw.sparkSession, f"{state}/winners", NUMERIC_IDS, batch_id)
    moved = added("winners", new_winners(stored, raw))
    return added("clean", new_survivors(stored, moved))


def clean_table(spark: SparkSession, state: str) -> DataFrame:
    """The cleaned orders after all batches so far. The last batch is named, as
    Spark takes two reads of one folder for the same rows otherwise, even when
    files came in between."""
    changes = read_changes(spark, f"{state}/clean", NUMERIC_IDS)
    last = changes.agg(F.max(BATCH)).first()[0]
    return current(changes if last is None else changes.where(F.col(BATCH) <= last))


class AggregateView:
    """A keyed table of sums kept current from clean-table changes. Keys whose
    ``alive`` measure has dropped to 0 are gone."""

    def __init__(self, name: str, keys: dict[str, Column], measures: dict[str, Column], schema: str, alive: str):
        self.name = name
        self.keys = keys
        self.measures = measures
        self.schema = schema
        self.alive = alive

    def _typed(self, df: DataFrame) -> DataFrame:
        target = df.sparkSession.createDataFrame([], self.schema).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    def apply(self, state: str, changed: DataFrame, batch_id: int) -> None:
        """Add one batch's differences: each measure's sum over the inserted rows
        less that over the deleted ones. A batch inserts and deletes an order once
        at most, so a change that repeats its order id is the same and counts once."""
        keys = [value.alias(name) for name, value in self.keys.items()]
        measures = [(F.col(CHANGE) * value).alias(name) for name, value in self.measures.items()]
        signed = changed.select(ORDER_KEY, CHANGE, *keys, *measures).distinct()
        append(self._typed(signed.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])), f"{state}/{self.name}", batch_id)

    def totals(self, spark: SparkSession, state: str) -> DataFrame:
        """The sums after all batches. A replayed batch repeats its rows, which
        count once."""
        differences = read(spark, f"{state}/{self.name}", spark.createDataFrame([], self.schema).schema).distinct()
        sums = differences.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        return self._typed(sums.where(F.col(self.alive) != 0))


def sales_measures() -> dict[str, Column]:
    return {"orders": F.lit(1).cast("bigint"), "units": F.col("qty").cast("bigint"), "revenue": F.col("price").cast(REVENUE)}


def run_clean_pipeline(state: str, views: Sequence[AggregateView]) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback: clean the batch and update every view."""

    def on_batch(raw: DataFrame, batch_id: int) -> None:
        changed = clean_batch(state, raw, batch_id)
        for view in views:
            view.apply(state, changed, batch_id)

    return on_batch
