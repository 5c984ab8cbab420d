"""Fault injection: plant exact numbers of bad cells to test quality rules.

Five independent passes each pick exactly k rows uniformly and damage one
column: product_id, country and customer_name become '' (30%) or 'Unknown'
(70%); price gets a '$' prefix; datetime gets a year in 1960..1990.

Picking exactly k of n rows at any scale: each row gets a 52-bit hash of
(seed, pass, row id); the k smallest hashes win. The k-th smallest is found
from a histogram over the top 20 hash bits (at most 2**20 buckets whatever
the table size) and a sort of the one bucket holding the boundary, so a
pass is a filter against one threshold, not a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash
from orderlens.functions.parse import instant_to_utc_wall_clock, wall_clock_text
from orderlens.functions.predicates import any_dirty
from orderlens.schema import BUSINESS_COLUMNS

BUCKET_SHIFT = 32  # 52-bit hashes, top 20 bits name the bucket
ROW_ID = "_row_id"

# (column, rows per fault, kind): k = round(n / rows per fault).
DEFAULT_PASSES = (
    ("product_id", 60, "placeholder"),
    ("country", 150, "placeholder"),
    ("customer_name", 300, "placeholder"),
    ("price", 60, "currency"),
    ("datetime", 150, "old_year"),
)


def pick_threshold(df: DataFrame, hash_col: str, k: int) -> tuple[int, int] | None:
    """(hash, row id) of the k-th smallest (hash, row id) of ``df``, or None
    when k <= 0. Rows at or below it are exactly the k smallest (all rows if
    k exceeds the count)."""
    if k <= 0:
        return None
    bucket = F.shiftright(F.col(hash_col), BUCKET_SHIFT)
    hist = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c"))
    # At most 2**20 rows, whatever the table size.
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("upto", F.sum("c").over(w))
    hit = cum.where(F.col("upto") >= k).orderBy("b").select("b", (F.col("upto") - F.col("c")).alias("before")).first()
    if hit is None:  # fewer than k rows: every row is picked
        top = df.agg(F.max(F.struct(F.col(hash_col), F.col(ROW_ID))).alias("m")).first().m
        return (top[0], top[1]) if top is not None else None
    rank = k - hit.before
    inside = df.where(bucket == hit.b).select(hash_col, ROW_ID).orderBy(hash_col, ROW_ID)
    row = inside.offset(rank - 1).limit(1).first()
    return row[0], row[1]


def picked(hash_col: str, threshold: tuple[int, int] | None) -> Column:
    if threshold is None:
        return F.lit(False)
    h, rid = threshold
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(ROW_ID) <= F.lit(rid)))


def _iso_text(clock: Column) -> Column:
    return F.replace(wall_clock_text(clock), F.lit(" "), F.lit("T"))


def text_form(df: DataFrame) -> DataFrame:
    """Every business cell as text: digits, 'true'/'false', the double's
    shortest decimal, datetime as 'yyyy-MM-ddTHH:mm:ss' in UTC; the empty
    string becomes NULL."""
    cols = []
    for c in BUSINESS_COLUMNS:
        t = df.schema[c].dataType.typeName()
        if t == "timestamp":
            v = _iso_text(instant_to_utc_wall_clock(c))
        elif t == "timestamp_ntz":
            v = _iso_text(F.col(c))
        elif t == "boolean":
            v = F.when(F.col(c), "true").when(~F.col(c), "false")
        else:
            v = F.col(c).cast("string")
        cols.append(F.when(v != "", v).alias(c))
    return df.select(*cols)


def _damage(column: str, kind: str, seed: int, tag: str) -> Column:
    c = F.col(column)
    if kind == "placeholder":
        blank = F.pmod(uniform_hash(seed, f"{tag}_blank", ROW_ID), F.lit(10)) < 3
        return F.when(blank, F.lit("")).otherwise(F.lit("Unknown"))
    if kind == "currency":
        return F.concat(F.lit("$"), c)
    if kind == "old_year":
        year = F.lit(1960) + F.pmod(uniform_hash(seed, f"{tag}_year", ROW_ID), F.lit(31))
        ts = c.try_cast("timestamp_ntz")
        moved = ts + F.make_ym_interval(year - F.year(ts), F.lit(0))  # 29 Feb becomes 28 Feb
        return _iso_text(moved)
    raise ValueError(kind)


def corrupt(spark: SparkSession, staged: DataFrame, n: int, seed: int = 7, passes=DEFAULT_PASSES) -> tuple[DataFrame, DataFrame]:
    """Apply the passes to ``staged`` text rows (with a unique ``_row_id``)
    and return (corrupted rows, dirty-row counts before and after each
    pass)."""
    out = staged
    flags = []
    for i, (column, per, kind) in enumerate(passes):
        tag = f"fault{i}_{column}"
        hcol = f"_h{i}"
        out = out.withColumn(hcol, uniform_hash(seed, tag, ROW_ID))
        k = (2 * n + per) // (2 * per)  # n / per rounded half up
        threshold = pick_threshold(out.select(hcol, ROW_ID), hcol, k)
        flag = f"_hit{i}"
        out = out.withColumn(flag, picked(hcol, threshold))
        flags.append((column, kind, tag, flag))
    # Dirty counts: state after pass i applies passes 0..i.
    stages = [any_dirty(BUSINESS_COLUMNS)]
    damaged = {}
    for column, kind, tag, flag in flags:
        damaged[column] = F.when(F.col(flag), _damage(column, kind, seed, tag)).otherwise(F.col(column))
        stages.append([damaged.get(c, F.col(c)) for c in BUSINESS_COLUMNS])
    count_exprs = [F.count_if(stages[0]).alias("before")]
    for i, view in enumerate(stages[1:]):
        dirty = F.lit(False)
        for cexpr in view:
            dirty = dirty | F.coalesce((cexpr == "Unknown") | (cexpr == "") | cexpr.startswith("$"), F.lit(False))
        count_exprs.append(F.count_if(dirty).alias(f"after_{flags[i][0]}"))
    counts = out.agg(*count_exprs)
    result = out.select(*[damaged.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS])
    return result, counts
