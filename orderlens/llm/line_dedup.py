"""Removal of lines that many documents share.

Two Bloom filters hold the line keys seen in one document and in two or more.
They have room for all lines of the corpus and are divided by hash range into
pieces of limited size. Each task fills its own pair of each piece; pairs merge in
a tree, where a key that two pairs hold once counts as seen twice. A filter never
misses a repeat, so only lines it suspects are shuffled, as digests, and counted
exactly. A corpus of more than ``MAX_BITS / LINE_BITS`` lines has more suspects,
as the finished filter must fit in every task; the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import slices, utf8
from orderlens.sources.tables import materialize

#: Pairs of filters that one task merges.
FAN_IN = 16
PROBES = 4
#: Bits for each line, in one piece of a filter, and in all pieces together.
LINE_BITS, PIECE_BITS, MAX_BITS = 12, 2**25, 2**30
FILTERS = "piece int, part int, once binary, twice binary"


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def line_keys(text: bytes, min_chars: int) -> set[bytes]:
    """The different keys of a text that are long enough to count."""
    keys = {line_key(line) for line in text.split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars}


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The filter positions of each hash, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(size) for i in range(PROBES)]).astype(np.int64)


class Bits:
    """Truth values, eight to a byte, so that several tasks' filters fit beside
    each other in an executor."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed

    def __len__(self) -> int:
        return 8 * len(self.packed)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.packed[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def add(self, at: np.ndarray) -> None:
        np.bitwise_or.at(self.packed, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


class SeenFilter:
    """Which hashes were added once, and which at least twice."""

    def __init__(self, size: int):
        self.once, self.twice = (Bits(np.zeros(size // 8, np.uint8)) for _ in range(2))

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        at = _bits(hashes, len(self.once))
        self.twice.add(at[:, (counts > 1) | self.once[at].all(0)])
        self.once.add(at)

    def packed(self) -> tuple[bytes, bytes]:
        return tuple(zlib.compress(x.packed.tobytes(), 1) for x in (self.once, self.twice))


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def _merged(pairs: pd.DataFrame) -> pd.DataFrame:
    once, twice = _unpacked(pairs.once[0]), _unpacked(pairs.twice[0])
    for a, b in zip(pairs.once[1:], pairs.twice[1:]):
        a = _unpacked(a)
        twice = twice | _unpacked(b) | (once & a)
        once = once | a
    return pd.DataFrame({"piece": pairs.piece[:1], "part": pairs.part[:1] // FAN_IN, "once": [zlib.compress(once.tobytes(), 1)], "twice": [zlib.compress(twice.tobytes(), 1)]})


class RepeatFilter:
    """The finished filters of all pieces: which hashes may be repeated."""

    def __init__(self, packed: list[bytes], size: int):
        self.pieces = [Bits(_unpacked(p)) if p else Bits(np.zeros(size // 8, np.uint8)) for p in packed]

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash was seen twice."""
        found = np.zeros(len(hashes), bool)
        piece, rest = divided(hashes, len(self.pieces))
        for i, seen in enumerate(self.pieces):
            mine = np.flatnonzero(piece == i)
            found[mine] = seen[_bits(rest[mine], len(seen))].all(0)
        return found


def divided(hashes: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """The piece of each hash, and its hash within that."""
    return hashes % np.uint64(pieces), hashes // np.uint64(pieces)


def filter_size(docs: DataFrame) -> tuple[int, int]:
    """How many pieces, and bits in each, hold all lines of the texts."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 1
    bits = min(MAX_BITS, max(2**16, 1 << (lines * LINE_BITS - 1).bit_length()))
    return -(-bits // PIECE_BITS), min(bits, PIECE_BITS)


def repeat_filter(docs: DataFrame, min_chars: int, pieces: int, size: int) -> list[bytes]:
    """The packed filters of line keys that two or more documents may share, one
    for each piece."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in slices(batches):
            keys = [k for text in utf8(batch["text"]) for k in line_keys(text, min_chars)]
            held.append(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)))
        piece, rest = divided(np.concatenate(held), pieces)
        for i in range(pieces):
            seen = SeenFilter(size)
            seen.add(rest[piece == i])
            once, twice = seen.packed()
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "once": [once], "twice": [twice]})

    texts = docs.select("text")
    pairs, parts = texts.mapInArrow(fill, FILTERS), texts.rdd.getNumPartitions()
    while parts > 1:
        pairs = pairs.groupBy("piece", F.expr(f"part div {FAN_IN}")).applyInPandas(_merged, FILTERS)
        parts = -(-parts // FAN_IN)
    found = {r.piece: bytes(r.twice) for r in pairs.select("piece", "twice").toLocalIterator()}
    return [found.get(i, b"") for i in range(pieces)]


def dedup_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines whose key stands in ``min_docs`` documents or
    more; with ``keep_first``, the document with the smallest ``doc_id`` keeps
    them. All columns stay; ``text`` holds the lines left, and ``n_lines`` and
    ``n_dropped`` are added or replaced.

    A NULL or empty text is one empty line. Empty keys are never dropped. Each
    row counts as a document, repeated rows too. Rows that share a ``doc_id``,
    or have none, lose a repeated line if any of them does.
    """
    pieces, size = filter_size(docs)
    twice = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars, pieces, size))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(twice.value, size)
        for batch in slices(batches):
            keys = [list(line_keys(text, min_chars)) for text in utf8(batch["text"])]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [k for of_text in keys for k in of_text]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat))
            hit = np.flatnonzero(seen.suspects(hashes))
            digests = pa.array([xxhash.xxh3_128_digest(flat[i]) for i in hit], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row[hit])), digests], ["doc_id", "digest"])

    found = materialize(docs.select("doc_id", "text").mapInArrow(suspects, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary"), "line-suspects")
    counted = found.groupBy("digest").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc"))
    repeated = materialize(counted.where(F.col("docs") >= min_docs).select("digest", "first_doc"), "repeated-lines")
    hits = found.join(repeated, "digest")
    if keep_first:
        hits = hits.where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    drops = hits.groupBy(F.col("doc_id").alias("__drop_doc")).agg(F.collect_set("digest").alias("__drop"))

    kept = docs.drop("n_lines", "n_dropped")
    order = [*kept.columns, "n_lines", "n_dropped"]

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(utf8(batch["text"]), batch["__drop"].to_pylist()):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [x for x in lines if not (k := line_key(x)) or xxhash.xxh3_128_digest(k) not in drop]
                    text = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(text)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in order], order)

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "n_lines bigint", "n_dropped bigint"]
    return kept.join(drops, F.col("doc_id").eqNullSafe(F.col("__drop_doc")), "left").drop("__drop_doc").mapInArrow(without, ", ".join(fields))
