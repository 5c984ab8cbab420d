"""Shards of limited size by extendible hashing.

A document's place is a string of hash bits. All documents start in one bucket;
a bucket over the limit splits on the next bit, the others stay. Sizes are
summed per cell of ``STEP`` further bits, so that one pass over the oversized
buckets settles that many splits. Each shard becomes a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import fresh_dir, materialize

STEP = 10
#: The last bits tell repeated rows apart, so that they can be split too.
ROW_BITS = 24


BITS, SIZE, SHARD = "__bits", "n_bytes", "shard"


def _entries(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their size and hash bits."""
    by_id = F.shiftleft(F.shiftright(F.xxhash64("doc_id"), ROW_BITS), ROW_BITS)
    by_row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.drop(SIZE, SHARD).select("*", size.alias(SIZE), by_id.bitwiseOR(by_row).alias(BITS))


def _cell(depth: int):
    return F.shiftrightunsigned(BITS, 64 - depth)


def _directory(entries: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """``cell, depth``: for each cell of the next bits, how many bits its bucket
    has once it fits; NULL if even the cell is too large."""
    sizes = entries.groupBy(_cell(start + STEP).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("docs"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(STEP))).alias("level")
    bucket = F.expr(f"shiftrightunsigned(cell, {STEP} - level)")
    sizes = materialize(sizes, "shard-cells")
    buckets = sizes.select("*", levels).groupBy("level", bucket.alias("bucket")).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("docs").alias("docs"))
    fits = buckets.where((F.col("n_bytes") <= max_bytes) | (F.col("docs") == 1)).select("level", "bucket")
    first = sizes.select("cell", levels).withColumn("bucket", bucket).join(fits, ["level", "bucket"]).groupBy("cell").agg((F.min("level") + start).alias("depth"))
    return materialize(sizes.select("cell").join(first, "cell", "left"), "shard-directory")


def _placed(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Stored ``entries`` with their ``shard``."""
    placed, open_ = entries.withColumn("__depth", F.lit(None).cast("int")), entries.select(SIZE, BITS)
    for start in range(0, 64 - STEP, STEP):
        directory = _directory(open_, start, max_bytes)
        found = directory.where("depth IS NOT NULL").select(F.col("cell").alias("__cell"), F.col("depth").alias("__found"))
        placed = placed.join(found, _cell(start + STEP) == F.col("__cell"), "left").withColumn("__depth", F.coalesce("__depth", "__found")).drop("__cell", "__found")
        too_large = directory.where("depth IS NULL").select("cell")
        if too_large.isEmpty():
            break
        open_ = open_.join(too_large, _cell(start + STEP) == F.col("cell"), "left_semi")
    prefix = F.lpad(F.bin(BITS), 64, "0")
    return placed.withColumn(SHARD, prefix.substr(F.lit(1), F.coalesce("__depth", F.lit(64)))).drop(BITS, "__depth")


def assign_shards(docs: DataFrame, max_bytes: int = 64 * 2**20) -> DataFrame:
    """``doc_id, n_bytes, shard`` of every row; ``shard`` is the bucket's hash
    prefix as text (empty while one shard holds all).

    A shard's texts take ``max_bytes`` at most in UTF-8, unless a single text is
    longer: it gets a shard of its own. NULL texts take no bytes. Repeated rows
    and rows without a ``doc_id`` count each.
    """
    return _placed(materialize(_entries(docs).select("doc_id", SIZE, BITS), "shard-entries"), max_bytes).select("doc_id", SIZE, SHARD)


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 * 2**20) -> DataFrame:
    """Write all rows and columns of ``docs`` below ``path``, which must not exist
    yet, with a folder ``shard=<prefix>`` for each shard of ``assign_shards`` (for
    the empty prefix, ``shard=all``), and return them read back. ``n_bytes`` and
    ``shard`` are added or replaced."""
    spark, copy = docs.sparkSession, f"{fresh_dir(docs.sparkSession, 'shard-texts')}/rows"
    # Rows must keep their bits between measuring and placing, so they are stored.
    entries = _entries(docs)
    entries.write.option("compression", "zstd").parquet(copy)
    placed = _placed(spark.read.schema(entries.schema).parquet(copy), max_bytes).replace("", "all", SHARD)
    placed.repartition(SHARD).write.option("compression", "zstd").partitionBy(SHARD).parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
