"""Small helpers shared by the operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash

#: Odd multiplier of the rolling hash, which wraps around at 64 bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LONG_WORD = 100


class Memo(dict):
    """Results of ``make`` by word. Once it holds ``limit`` of them, those not
    asked for again until the next ``limit`` are forgotten; long words aren't
    kept at all. So it never outgrows a worker."""

    def __init__(self, make, limit: int = 300_000):
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word):
        made = self.older.get(word)
        if made is None:
            made = self.make(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.older = self.copy()
                self.clear()
            self[word] = made
        return made


_codes = Memo(xxhash.xxh3_64_intdigest)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that what is made from a piece stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; NULL is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring codes."""
    count = max(0, len(codes) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(length):
        hashes = hashes * MULTIPLIER + codes[i : i + count]
    return hashes


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash
    of ``key``: the same rows in every run."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(uniform_hash(0, "sample", key) < F.lit(int(share * 2**52)))
