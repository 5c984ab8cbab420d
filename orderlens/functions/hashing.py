"""Deterministic per-row random numbers.

Spark's ``rand(seed)`` depends on how rows are partitioned. Generated and
sampled data must not, so draws hash the seed, a tag naming the draw and the
row key: the same inputs give the same number on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hex digits of the MD5 that make the draw: 13 digits = 52 bits,
# which fits a signed bigint exactly.
HASH_HEX_DIGITS = 13


def uniform_hash(seed, tag: str, key) -> Column:
    """Integer in [0, 2**52) from the first 13 hex digits of
    md5('<seed>|<tag>|<key>')."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, HASH_HEX_DIGITS), 16, 10).cast("bigint")


def uniform_int(seed, tag: str, key, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi] (inclusive) for each row."""
    return F.lit(lo) + F.pmod(uniform_hash(seed, tag, key), F.lit(hi - lo + 1))
