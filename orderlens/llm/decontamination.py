"""Removal of benchmark texts from training documents.

Every window of consecutive words of a test item is one n-gram. Their hashes are
broadcast as a set, and each document's windows are looked up in it; what the
hashes suggest is verified word by word. A benchmark too large for one broadcast
is divided into blocks of limited size, and the documents are scanned once for
each. Found places are kept as spans of words, which can be cut out, or the
document dropped.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import MULTIPLIER, slices, utf8, word_codes
from orderlens.sources.tables import materialize

#: Most bytes of n-grams that one broadcast holds, and what an n-gram takes besides its text.
BLOCK_BYTES, GRAM_BYTES = 32 * 2**20, 200
SPANS = "array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
#: A-Z in lower case; all other ASCII characters but letters and digits separate words.
_normal = bytes((b + 32 if 65 <= b <= 90 else b) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_normal).split()


def test_grams(items: DataFrame, window: int) -> DataFrame:
    """``gram, item_id``: each different run of ``window`` words of each item, or
    all its words if it has fewer. Items without words have none."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in utf8(batch["text"]):
                words = plain_words(text)
                found.append({b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set())
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([pa.array([g for f in found for g in f], pa.binary()), batch["item_id"].take(row)], ["gram", "item_id"])

    made = items.select(F.col("item_id").cast("string"), "text").mapInArrow(grams, "gram binary, item_id string")
    return made.distinct()


class GramSet:
    """N-grams with their items. ``find`` looks up all windows of many texts at once."""

    def __init__(self, items_of: dict[bytes, list[str]]):
        self.items_of = items_of
        by_length = defaultdict(list)
        for gram in items_of:
            by_length[gram.count(b" ") + 1].append(gram)
        self.bits = max(16, (8 * len(items_of)).bit_length())
        self.filters = {}
        for length, grams in sorted(by_length.items()):
            codes = word_codes([w for g in grams for w in g.split(b" ")]).reshape(-1, length)
            hashes = np.zeros(len(grams), np.uint64)
            for column in codes.T:
                hashes = hashes * MULTIPLIER + column
            seen = np.zeros(1 << self.bits, bool)
            seen[self._slot(hashes)] = True
            self.filters[length] = seen, np.unique(hashes)

    def __reduce__(self):
        return GramSet, (self.items_of,)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """First word, length and items of every n-gram in ``words``."""
        codes, hashes = word_codes(words), np.zeros(len(words), np.uint64)
        for length in range(1, max(self.filters, default=0) + 1):
            hashes = hashes[: len(words) - length + 1] * MULTIPLIER + codes[length - 1 :]
            if length in self.filters:
                seen, exact = self.filters[length]
                at = np.flatnonzero(seen[self._slot(hashes)])
                at = at[exact[np.searchsorted(exact, hashes[at]).clip(max=len(exact) - 1)] == hashes[at]]
                for i in at.tolist():
                    if items := self.items_of.get(b" ".join(words[i : i + length])):
                        yield i, length, items


def _spans(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans' union, in order, as few spans as possible."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _scan(rows: DataFrame, grams: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``rows``, with the spans and items of ``grams`` added."""
    listed = defaultdict(list)
    for r in grams.toLocalIterator():
        listed[bytes(r.gram)].append(r.item_id)
    shared = rows.sparkSession.sparkContext.broadcast(GramSet(dict(listed)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, spans, item_ids = [], [], []
            for text, old_spans, old_items in zip(utf8(batch["text"]), batch["leaked_spans"].to_pylist(), batch["leaked_items"].to_pylist()):
                words = plain_words(text)
                hits = list(shared.value.find(words)) if words else []
                n_words.append(len(words))
                spans.append(_spans([(s["start"], s["end"]) for s in old_spans] + [(i, i + n) for i, n, _ in hits]))
                item_ids.append(sorted({*old_items, *(item for _, _, items in hits for item in items if item is not None)}))
            new = {"n_words": pa.array(n_words, pa.int64()), "leaked_spans": pa.array(spans, _SPANS), "leaked_items": pa.array(item_ids, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in [*keep, *new]], [*keep, *new])

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(scan, ", ".join([*kinds, "n_words bigint", f"leaked_spans {SPANS}", "leaked_items array<string>"]))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` of every row of ``docs``, with ``n_words``, ``leaked_spans`` (the
    runs of words, from 0, that stand inside a window of a test item) and
    ``leaked_items`` (those items' ids as text, sorted as text, each once).

    A NULL or empty text has no words. Repeated rows are judged alike. Items with
    a NULL text have no windows; those without an ``item_id`` leave spans but no
    id. ``items`` has ``item_id, text``; it may be empty.
    """
    grams = materialize(test_grams(items, window), "test-grams")
    size = grams.agg(F.sum(F.octet_length("gram") + GRAM_BYTES)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    columns = [c for c in columns if c not in ("n_words", "leaked_spans", "leaked_items")]
    rows = docs.select(*dict.fromkeys([*columns, "text"]), F.array().cast(SPANS).alias("leaked_spans"), F.array().cast("array<string>").alias("leaked_items"))
    for block in range(blocks):
        part = grams.where(F.pmod(F.xxhash64("gram", "item_id"), F.lit(blocks)) == block)
        last = block == blocks - 1
        rows = _scan(rows, part, columns if last else list(dict.fromkeys([*columns, "text"])))
        if not last:
            rows = materialize(rows, "leaks-so-far")
    return rows


def leaked_words(spans: str = "leaked_spans") -> Column:
    """How many words the spans hold."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s.end - s.start)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without what they share with test items. A document of which more
    than ``max_share`` of the words leaked goes; from the others, each leaked span
    is cut out, from its first word's beginning to its last word's end. Rows with
    NULL or empty texts stay as they are. A column ``n_words`` is brought up to
    the words before the cut."""
    columns = [c for c in docs.columns if c not in ("leaked_spans", "leaked_items")]
    found = find_leaks(docs, items, window, columns)
    left = found.where(leaked_words() <= F.col("n_words") * max_share).select(*columns, "leaked_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for row, spans in enumerate(batch["leaked_spans"].to_pylist()):
                if spans:
                    texts[row] = without_spans(texts[row], [(s["start"], s["end"]) for s in spans])
            text = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else batch[c] for c in columns], columns)

    return left.mapInArrow(cut, left.drop("leaked_spans").schema)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without these runs of words."""
    inside = np.frombuffer(text.translate(_normal), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, text[at:]])
