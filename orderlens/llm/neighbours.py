"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Each vector is scaled to length one, lifted into ``CODE_BITS`` dimensions by a
seeded random rotation and stored as the signs of its coordinates, with the
scalar that corrects inner products taken from signs. A query's inner product
with a vector is estimated from the code within a known error; only vectors
whose upper bound reaches the k-th best lower bound are measured exactly.
Queries and vectors meet in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize

CODE_BITS = 512
#: Standard errors that the bounds allow for.
WIDTH = 4.0
#: Vectors and queries that meet in one task, and in one matrix.
VECTOR_BLOCK, QUERY_BLOCK, TILE = 65_536, 16_384, 2048
VECTORS = "vec_id bigint, embedding array<double>, code binary, scale double"


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """Orthonormal rows-to-code-space map, the same in every process."""
    bits = -(-max(CODE_BITS, dims) // 8) * 8
    return np.linalg.qr(np.random.default_rng(7).standard_normal((bits, dims)))[0].astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length one; the largest component first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, code, scale`` of every vector that has a direction:
    not NULL, zero or empty, all components present and finite. Of several
    vectors under one ``vec_id`` the greatest counts."""
    fit = "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(fit)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turned = unit(_matrix(part["embedding"])) @ rotation(int(size)).T
                signs = np.packbits(turned > 0, axis=1)
                scale = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([s.tobytes() for s in signs]), pa.array(scale)], ["vec_id", "embedding", "code", "scale"])

    return whole.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).mapInArrow(code, VECTORS)


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of these vectors."""
    found: list[tuple[np.ndarray, ...]] = []
    if vectors.num_rows and queries.num_rows:
        ids, exact, scale = vectors["vec_id"].to_numpy(), unit(_matrix(vectors["embedding"])), vectors["scale"].to_numpy()
        codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        asked, wanted = queries["vec_id"].to_numpy(), unit(_matrix(queries["embedding"]))
        bits = codes.shape[1] * 8
        error = (WIDTH * np.sqrt((1 - scale**2).clip(0) / (scale**2 * (bits - 1)))).astype(np.float32)
        for start in range(0, len(asked), TILE):
            turned = (wanted[start : start + TILE] @ rotation(exact.shape[1]).T).astype(np.float32)
            best = np.full((len(turned), k), -np.inf, np.float32)
            likely = []
            for i in range(0, len(ids), TILE):
                signs = np.unpackbits(codes[i : i + TILE], axis=1).astype(np.float32) * 2 - 1
                guess = turned @ signs.T / (scale[i : i + TILE] * np.sqrt(bits)).astype(np.float32)
                low = np.where(asked[start : start + TILE, None] == ids[None, i : i + TILE], -np.inf, guess - error[i : i + TILE])
                best = np.partition(np.hstack([best, low]), -k, axis=1)[:, -k:]
                q, v = np.nonzero(guess + error[i : i + TILE] >= best.min(axis=1)[:, None])
                likely.append((q, v + i, (guess + error[i : i + TILE])[q, v]))
            q, v, high = map(np.concatenate, zip(*likely))
            near = (high >= best.min(axis=1)[q]) & (ids[v] != asked[start + q])
            q, v = q[near], v[near]
            score = np.concatenate([(wanted[start + q[i : i + 100_000]] * exact[v[i : i + 100_000]]).sum(axis=1) for i in range(0, len(q), 100_000)] or [np.zeros(0)])
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            first = np.searchsorted(q, q)
            top = np.arange(len(q)) - first < k
            found.append((asked[start + q[top]], ids[v[top]], score[top]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by
    cosine, nearest first, ties to the smaller ``vec_id``. Both sides come from
    ``build_index``. A query never finds its own ``vec_id``, and vectors of
    another length are no candidates."""
    parallel = index.sparkSession.sparkContext.defaultParallelism
    n_vectors = max(parallel, -(-index.count() // VECTOR_BLOCK))
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumns({"dims": F.size("embedding"), own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    keys = ["dims", "v", "q"]
    found = (
        dealt(index, "v", n_vectors, "q", n_queries).groupBy(*keys)
        .cogroup(dealt(queries, "q", n_queries, "v", n_vectors).groupBy(*keys))
        .applyInArrow(lambda vectors, asked: _search(vectors, asked, k), "query_id bigint, vec_id bigint, score double")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every(vectors: DataFrame, step: int = 50, k: int = 5) -> DataFrame:
    """The nearest neighbours of the vectors whose ``vec_id`` is divisible by ``step``."""
    index = materialize(build_index(vectors), "vector-index")
    return nearest(index, index.where(F.col("vec_id") % step == 0), k)
