"""Reproducible sampling and cheap approximate summaries.

Samples hash each row's key with a seed, so the same rows are drawn on any
cluster layout. Approximate summaries use Spark's mergeable sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles): each
task builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash

# Relative standard deviation asked of HyperLogLog++: 1% keeps estimates
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42, tag: str = "sample", buckets: int = 10_000) -> DataFrame:
    """Rows whose hash of '<seed>|<tag>|<key>' falls in the lowest
    ``fraction`` of ``buckets``; independent of partitioning."""
    cut = int(round(fraction * buckets))
    return df.where(F.pmod(uniform_hash(seed, tag, key), F.lit(buckets)) < cut)


def approx_distinct_by(df: DataFrame, by: Sequence[str], column: str, alias: str) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``by``."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("double").alias(alias))


def approx_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, distinct_estimate) for every column, one pass.

    Cells are unrolled to (column, text) pairs and one sketch is kept per
    column name: a 1% HyperLogLog++ holds about 1,600 register words, and
    one aggregate with a sketch per column would carry sixteen times that
    in every aggregation buffer. Text forms of the typed values are
    distinct exactly when the values are.
    """
    columns = list(columns or df.columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(cells))
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("distinct_estimate"))
    )


def approx_quantiles_by(df: DataFrame, by: Sequence[str], column: str, qs: Sequence[float] = (0.5, 0.9, 0.99), names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Approximate quantiles of ``column`` (as double) per ``by``; each is
    a value of the group whose rank is within n / 10000 of q x n."""
    agg = df.groupBy(*by).agg(
        F.percentile_approx(F.col(column).cast("double"), list(qs), QUANTILE_ACCURACY).alias("_q")
    )
    return agg.select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, item: str, weight: str, share: float = 0.01) -> DataFrame:
    """Items whose summed ``weight`` is at least ``share`` of the total.

    One aggregation with map-side combine: each task ships one partial sum
    per item it saw, so the shuffle is bounded by distinct items per task,
    and the sums are exact. The total is a scalar subquery over the same
    aggregate.
    """
    per_item = df.groupBy(item).agg(F.sum(weight).cast("double").alias("est_units"))
    total = per_item.agg(F.sum("est_units")).scalar()
    return per_item.where(F.col("est_units") >= F.lit(share) * total)
