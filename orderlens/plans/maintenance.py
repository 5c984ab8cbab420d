"""Table maintenance jobs: loading delivered files, merging a new batch of
cleaned orders and linking raw orders that share ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, ingest, linking
from orderlens.schema import NUMERIC_IDS
from orderlens.sources.tables import fresh_dir, read_table
from orderlens.streaming.state import current, read_changes

CUTOFF = "2024-01-01 00:00:00"


def ingest_feed_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The raw table after loading every fit file of the feed that ``root``
    doesn't hold yet. Name the same ``root`` again to resume; without one, a
    new table is begun."""
    root = root or fresh_dir(spark, "ingest_feed_files")
    return ingest.ingest(read_table(spark, tables, "feed_files"), read_table(spark, tables, "order_feed"), root)


def upsert_clean_orders(spark: SparkSession, tables: str, cutoff: str = CUTOFF) -> DataFrame:
    """Clean the rows loaded before ``cutoff`` into the orders table, clean
    the later rows on their own as a batch, and merge the batch into the table
    by order id."""
    feed = read_table(spark, tables, "order_feed")
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    path = fresh_dir(spark, "upsert_clean_orders")
    for part in (feed.where(early), feed.where(~early)):
        linking.merge_into(path, cleaning.clean_orders(part, NUMERIC_IDS))
    return current(read_changes(spark, path, NUMERIC_IDS))


def linked_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of typed complete raw orders tied by shared order or payment
    ids, directly or through chains."""
    complete = cleaning.complete_rows(read_table(spark, tables, "order_feed"), NUMERIC_IDS)
    return linking.linked_groups(complete)
