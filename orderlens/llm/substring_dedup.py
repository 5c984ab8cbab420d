"""Removal of long passages that an earlier document already has.

A passage is a window of consecutive words. Every window holds one word run
with the smallest hash, its anchor, so equal windows have equal anchors. Only
windows whose anchor stands in two documents can repeat. Neighbouring windows
with one anchor travel together as a segment, which holds its words once, and
segments with equal anchors meet in one task. There the suffixes that start in
the segments are split by prefixes, as long as it takes for a group to fit in
memory, and each group becomes a suffix tree. Its inner nodes at the depth of a
window are the repeats; repeated windows side by side form one maximal passage.

A passage that very many documents share meets in steps: in the task that reads
the documents, then in parts of its anchor, then as a whole. Each step passes a
window on only for the earliest document it saw. Whole copies of a text are
settled by its hash and have no suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import rolling, slices, utf8, word_codes
from orderlens.sources.tables import materialize

#: Suffixes in one tree, and suffixes that one task holds at a time.
TREE, HELD = 100_000, 500_000
#: Documents that share an anchor in one task; more are divided into parts.
PART = 5_000
SEGMENT = "doc_id bigint, text_key bigint, start int, windows int, anchor bigint, parts int, words binary"
COLUMNS = [column.split()[0] for column in SEGMENT.split(", ")]
#: More windows than any text has.
EVERYWHERE = 2**31 - 1


def window_anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of a run of words in it."""
    run = max(1, window // 3)
    hashes, count = rolling(codes, run), max(0, len(codes) - window + 1)
    return reduce(np.minimum, (hashes[i : i + count] for i in range(window - run + 1))).view(np.int64)


def prefix_groups(words: np.ndarray, starts: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, int]]:
    """The suffixes at ``starts`` in groups of at most ``TREE``, as indices, with
    the number of words that all of a group share. Suffixes with one prefix stay
    together; a prefix with too many is lengthened, up to a whole window."""
    waiting = [(np.arange(len(starts)), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) <= TREE or depth == window:
            yield group, depth
            continue
        letters = words[starts[group] + depth]
        order = np.argsort(letters, kind="stable")
        group, letters = group[order], letters[order]
        ends = np.r_[np.flatnonzero(letters[1:] != letters[:-1]) + 1, len(group)]
        begin = 0
        while begin < len(group):
            fitting = np.searchsorted(ends, begin + TREE, "right") - 1
            if fitting >= 0 and ends[fitting] > begin:
                waiting.append((group[begin : ends[fitting]], depth))
                begin = ends[fitting]
            else:
                end = ends[np.searchsorted(ends, begin, "right")]
                waiting.append((group[begin:end], depth + 1))
                begin = end


def suffix_tree(words: np.ndarray, starts: np.ndarray, window: int, shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The tree of the suffixes at ``starts``, cut off at ``window`` words: its
    leaves in order, and the depth in words of the inner node where each leaf
    parts from the one before it. All suffixes share their first words."""
    if shared == window:
        return np.arange(len(starts)), np.full(len(starts) - 1, window)
    suffixes = np.lib.stride_tricks.sliding_window_view(words, window)[starts, shared:]
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1] * 8}").ravel())
    suffixes = suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    return order, np.where(differ.any(axis=1), shared + differ.argmax(axis=1), window)


def earliest_documents(words: np.ndarray, starts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """For each suffix, the smallest document below its node at window depth."""
    first = np.empty_like(docs)
    for group, shared in prefix_groups(words, starts, window):
        order, depths = suffix_tree(words, starts[group], window, shared)
        leaves, nodes = group[order], np.flatnonzero(np.r_[True, depths < window])
        first[leaves] = np.repeat(np.minimum.reduceat(docs[leaves], nodes), np.diff(np.r_[nodes, len(leaves)]))
    return first


def settle(segments: pa.Table, window: int) -> pa.RecordBatch:
    """The segments cut into passages that a smaller document among them has,
    which lose their words, and the rest."""
    doc, start, windows = (segments[c].to_numpy() for c in ("doc_id", "start", "windows"))
    words = np.frombuffer(b"".join(segments["words"].to_pylist()), np.uint64)
    row = np.repeat(np.arange(len(doc)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = np.arange(len(row)) + row * (window - 1)
    repeated = doc[row] > earliest_documents(words, places, doc[row], window)
    cut = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])])
    size = np.diff(np.r_[cut, len(row)])
    left = [None if again else words[p : p + n + window - 1].tobytes() for again, p, n in zip(repeated[cut], places[cut], size)]
    same = segments.take(pa.array(row[cut])).combine_chunks()
    columns = {"start": pa.array((start[row] + offset)[cut], pa.int32()), "windows": pa.array(size, pa.int32()), "words": pa.array(left, pa.binary())}
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.array(same[c].to_numpy()) for c in COLUMNS], COLUMNS)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, packed``: the texts compressed, as they make up most of
    what is shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in slices(batches):
            packed = pa.array([compress(text) for text in utf8(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], packed], ["doc_id", "text_key", "packed"])

    return docs.mapInArrow(pack, "doc_id bigint, text_key bigint, packed binary")


def _unpacked(packed: pa.Array) -> list[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [decompress(text) for text in packed.to_pylist()]


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, anchors``: the anchors that another text has too, each
    with the number of parts that its documents are divided into."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(window_anchors(word_codes(text.split()), window)) for text in utf8(batch["text"])]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), batch["text_key"].take(row), pa.array(np.concatenate(found))], ["doc_id", "text_key", "anchor"])

    found = materialize(docs.mapInArrow(anchors, "doc_id bigint, text_key bigint, anchor bigint"), "anchors")
    spread = found.groupBy("anchor").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"), F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    shared = materialize(spread.where("first < last").select("anchor", "parts"), "shared-anchors")
    return found.join(shared, "anchor").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("anchor", "parts")).alias("anchors"))


def _copies(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` of documents whose whole text an earlier one has."""
    same = ["text_key", "other_key", "n_bytes"]
    texts = materialize(docs.select("doc_id", "text_key", F.hash("text").alias("other_key"), F.octet_length("text").alias("n_bytes")), "texts")
    firsts = materialize(texts.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("docs")).where("docs > 1"), "first-texts")
    return texts.join(firsts, same).where("doc_id > first").select("doc_id", "text_key").distinct()


def _segments(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """The segments of windows that may repeat, settled within each task: a
    common passage leaves it once."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for batch in slices(batches):
            for doc, key, text, shared in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), _unpacked(batch["packed"]), batch["anchors"]):
                codes = word_codes(text.split())
                own = window_anchors(codes, window)
                wanted, parts = (shared.values.field(c).to_numpy() for c in ("anchor", "parts"))
                order = np.argsort(wanted)
                match = order[np.searchsorted(wanted, own, sorter=order).clip(max=len(order) - 1)]
                starts = np.flatnonzero(wanted[match] == own)
                cut = np.flatnonzero(np.r_[True, (np.diff(starts) > 1) | (np.diff(own[starts]) != 0)])
                sizes, match, starts = np.diff(np.r_[cut, len(starts)]), match[starts[cut]], starts[cut]
                held += [(doc, key, p, n, wanted[m], parts[m], codes[p : p + n + window - 1].tobytes()) for p, n, m in zip(starts, sizes, match)]
                windows += sizes.sum()
                if windows >= HELD:
                    yield settle(pa.table(list(map(pa.array, zip(*held))), COLUMNS), window)
                    held, windows = [], 0
        if held:
            yield settle(pa.table(list(map(pa.array, zip(*held))), COLUMNS), window)

    return _packed(docs).join(anchors, ["doc_id", "text_key"]).mapInArrow(segments, SEGMENT)


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, start, windows``: runs of windows that also start in a
    document with a smaller ``doc_id``; copies of an earlier text have
    ``EVERYWHERE`` windows. ``docs`` has ``doc_id, text_key, text``."""
    copies = materialize(_copies(docs), "copied-texts")
    anchors = _repeated_anchors(docs, window).join(copies, ["doc_id", "text_key"], "left_anti")

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [batch for batch in batches if batch.num_rows]
        if group:
            yield settle(pa.Table.from_batches(group), window)

    def met(segments: DataFrame, *keys) -> DataFrame:
        total = segments.agg(F.sum("windows")).first()[0] or 0
        tasks = max(-(-total // HELD), segments.sparkSession.sparkContext.defaultParallelism)
        return segments.repartition(tasks, *keys).mapInArrow(trees, SEGMENT)

    within_tasks = materialize(_segments(docs, anchors, window), "segments")
    within_parts = materialize(met(within_tasks.where("words IS NOT NULL"), "anchor", F.expr("pmod(xxhash64(doc_id), parts)")).where("words IS NULL OR parts > 1"), "segments-in-parts")
    whole = met(within_parts.where("words IS NOT NULL"), "anchor")
    found = reduce(DataFrame.unionByName, (df.where("words IS NULL").select("doc_id", "text_key", "start", "windows") for df in (within_tasks, within_parts, whole)))
    return found.unionByName(copies.withColumns({"start": F.lit(0), "windows": F.lit(EVERYWHERE)}))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row: each word covered by a
    window that also starts in a document with a smaller ``doc_id`` goes, the
    words left are joined by one space.

    Words are split at ASCII white space and compared as they are. A NULL or
    short text has no window. Rows without a ``doc_id`` neither lose words nor
    count as a source. Rows that share a ``doc_id`` don't affect each other.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    found = repeated_passages(keyed.where("doc_id IS NOT NULL AND text IS NOT NULL"), window)
    passages = found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("passages"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, at in zip(_unpacked(batch["packed"]), batch["passages"]):
                words = text.split()
                n_words.append(len(words))
                if at.is_valid:
                    start, windows = (at.values.field(c).to_numpy().astype(int) for c in ("start", "windows"))
                    change = np.zeros(len(words) + 1, int)
                    if len(words) >= window:
                        np.add.at(change, start, 1)
                        np.add.at(change, (start + windows + window - 1).clip(max=len(words)), -1)
                    words = [w for w, inside in zip(words, np.cumsum(change)) if not inside]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return _packed(keyed).join(passages, ["doc_id", "text_key"], "left").mapInArrow(without, "doc_id bigint, n_words bigint, n_removed bigint, text string")
