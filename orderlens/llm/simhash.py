"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, bit by bit, the majority of its
shingles' hashes. Fingerprints within ``distance`` bits are linked. They agree
on at least one of ``distance + 1`` bit bands, so equal bands meet in one task;
there, tiles sorted by bit count are compared exactly with exclusive-or, and
tile pairs whose bit counts lie too far apart are skipped. A band value that
too many fingerprints share is split into parts, and every pair of parts is
compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import slices, utf8
from orderlens.operators.components import connected_components
from orderlens.sources.tables import materialize

SEED = 42
#: Fingerprints compared at once, and fingerprints in a part of a common band.
TILE, PART = 512, 8192
#: Hashes whose bits are counted at once.
BLOCK = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 without words. A text
    shorter than a shingle counts as one."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    ones = sum(np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [fingerprint(text, shingle_words) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(made, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(codes, "doc_id bigint, fingerprint bigint")


def _joining(a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Those of the links a-b that join groups; ``roots`` is brought up to date."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        high, first = np.unique(high, return_index=True)
        yield a[first], b[first]
        parent = np.arange(len(roots))
        parent[high] = low[first]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots[:] = parent[roots]


def tile_links(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked codes: enough links to hold each group together.
    ``codes`` are sorted by bit count."""
    ones, roots = np.bitwise_count(codes).astype(int), np.arange(len(codes))
    for i in range(0, len(codes), TILE):
        left = codes[i : i + TILE, None]
        for j in range(i, len(codes), TILE):
            if ones[j] - ones[i + len(left) - 1] > distance:
                break
            a, b = np.nonzero(np.bitwise_count(left ^ codes[None, j : j + TILE]) <= distance)
            yield from _joining(a + i, b + j, roots)


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between ``node``s whose ``fingerprint``s differ in at most
    ``distance`` bits. Linked groups are whole, but not every pair is listed."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    bands = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = codes.select("node", "fingerprint", F.inline(F.array(*bands)))
    common = materialize(keyed.groupBy("band", "value").count().where(F.col("count") > PART), "common-bands")
    parts = F.coalesce(F.ceil(F.col("count") / PART), F.lit(1)).cast("int")
    split = (
        keyed.join(common, ["band", "value"], "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("node", "fingerprint", F.bit_count("fingerprint").alias("ones"), F.xxhash64("band", "value", F.least("part", "other"), F.greatest("part", "other")).alias("pair"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("pair", "fingerprint", "node"))]
            pair, code, node = held
            starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(pair)] if batch is None else starts[1:]
            starts = starts[: len(ends)]
            links = [
                (node[s + a], node[s + b])
                for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                for a, b in tile_links(code[s:e].view(np.uint64), distance)
            ]
            held = [h[ends[-1] if len(ends) else 0 :] for h in held]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])

    return split.repartition("pair").sortWithinPartitions("pair", "ones").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``:
    ``component_id`` is the smallest ``doc_id`` that links reach.

    Texts without words (NULL, empty) share the fingerprint 0 and are linked
    like any other. Rows without a ``doc_id`` take the component of their
    fingerprint, or NULL if no row with an id has it, and link nothing.
    Repeated rows stay.
    """
    codes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(codes.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(near_links(nodes, distance), "a", "b")
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return codes.join(materialize(labels, "fingerprint-groups"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
