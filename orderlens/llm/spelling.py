"""Grouping of spelling variants: words that one inserted, deleted or replaced
letter turns into a much more frequent word.

Words are compared densely in tiles: their code points stand in padded matrices,
once from the left and once from the right, and a tile pair's common prefixes and
suffixes are measured all at once. Two words are one edit apart if these lengths
add up to the longer word's length less one. Such words share the letters before
a common place near the edit and those after the next one, so words that agree
there are brought together first and tiles without common letters are skipped.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import slices
from orderlens.sources.tables import materialize

#: Places that divide a word; more of them make smaller groups, but more of these.
PLACES = 3
#: Words in a tile, code points in a tile's matrix, and words in a part of a common group.
TILE, TILE_POINTS, PART = 256, 2**20, 16_384
#: Different words that a task counts before it sends them on.
COUNTED = 500_000
#: Latin letters in one byte each, A-Z in lower case; the rest separates words.
_letters = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 0xC0 or chr(b) in string.ascii_letters else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_letters).split()


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: the different words of all texts that have enough letters and
    occurrences."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts]), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                counts.update([w for w in latin_words(text or "") if len(w) >= min_length])
            if len(counts) >= COUNTED:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _places(length: str) -> list[str]:
    """SQL of the places that divide a word of this length, its ends included."""
    return [f"({length} * {i} div {PLACES})" for i in range(PLACES + 1)]


def _meetings(words: DataFrame) -> DataFrame:
    """``word, n, longer, place, pair``: each word once for every place and for each
    length, its own or one more, that the longer word of a pair may have. Words of
    a pair meet where the letters before the place and after the next one agree."""
    kinds = []
    for longer in ("length(word)", "length(word) + 1"):
        at = _places(f"({longer})")
        for i in range(PLACES):
            outer = f"left(word, {at[i]}), right(word, {longer} - {at[i + 1]})"
            kinds.append(f"struct({longer} AS longer, {i} AS place, xxhash64({longer}, {i}, {outer}) AS meeting)")
    met = words.select("word", "n", F.expr(f"inline(array({', '.join(kinds)}))"))
    common = materialize(met.groupBy("meeting").count().where(F.col("count") > PART), "common-affixes")
    parts = F.coalesce(F.ceil(F.col("count") / PART), F.lit(1)).cast("int")
    split = (
        met.join(common, "meeting", "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    pair = F.xxhash64("meeting", F.least("part", "other"), F.greatest("part", "other"))
    # Within a pair of different parts, only words from different ones are compared.
    return split.select("word", "n", "longer", "place", pair.alias("pair"), F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).cast("int").alias("side"))


def _matrices(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' first and last ``width`` code points, one row per position."""
    sides = ([w[:width].ljust(width, b"\0") for w in words], [w[: -width - 1 : -1].ljust(width, b"\0") for w in words])
    return tuple(np.ascontiguousarray(np.frombuffer(b"".join(s), np.uint8).reshape(len(words), width).T) for s in sides)


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of ``a`` with each of ``b``, how many first positions agree."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    total = np.zeros(same.shape, np.int32)
    for x, y in zip(a, b):
        same &= (x[:, None] == y[None, :]) & (x[:, None] > 0)
        if not same.any():
            break
        total += same
    return total


def near_in_tile(words: list[bytes], others: list[bytes], longer: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of ``words`` are one edit from which of ``others``. ``longer`` is the
    greater length that a pair must have, and ``place`` where its edit must lie, so
    that a pair that meets in several places counts in one."""
    width = int(longer.max())
    (left, right), (other_left, other_right) = _matrices(words, width), _matrices(others, width)
    sizes = np.array([*map(len, words)])[:, None], np.array([*map(len, others)])[None, :]
    fit = (np.maximum(*sizes) == longer[:, None]) & (np.minimum(*sizes) >= longer[:, None] - 1)
    prefix = common_length(left, other_left)
    here = (prefix >= (longer * place // PLACES)[:, None]) & (prefix < (longer * (place + 1) // PLACES)[:, None])
    return fit & here & (prefix + common_length(right, other_right) >= longer[:, None] - 1)


def _near_pairs(words: list[bytes], pair: np.ndarray, side: np.ndarray, longer: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words, each pair once. Rows with the same ``pair`` follow
    each other, so a tile is compared with itself and with those that its last
    ``pair`` reaches."""
    found, start = [(np.zeros(0, int),) * 2], 0
    while start < len(words):
        size = max(1, min(TILE, TILE_POINTS // int(longer[start : start + TILE].max())))
        mine = slice(start, start + size)
        for at in range(start, len(words), size):
            if at > start and pair[at] != pair[mine][-1]:
                break
            other = slice(at, at + size)
            together = (pair[mine, None] == pair[None, other]) & ((side[mine, None] < 0) | (side[mine, None] != side[None, other]))
            if at == start:
                together = np.triu(together, 1)
            if together.any():
                a, b = np.nonzero(together & near_in_tile(words[mine], words[other], longer[mine], place[mine]))
                found.append((a + start, b + at))
        start += size
    return tuple(map(np.concatenate, zip(*found)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many of the ``words`` are one edit away,
    and the most frequent of them (the first in code-point order among equals).
    Words without any are left out."""

    def summed(rows: pa.Table) -> pa.Table:
        text = [w.encode("latin-1") for w in rows["word"].to_pylist()]
        a, b = _near_pairs(text, *(rows[c].to_numpy() for c in ("pair", "side", "longer", "place")))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        numbers = {w: i for i, w in enumerate(sorted(set(text)))}
        word, n = np.array([numbers[w] for w in text]), rows["n"].to_numpy()
        order = np.lexsort((word[b], -n[b], word[a]))
        a, b = a[order], b[order]
        _, first, counts = np.unique(word[a], return_index=True, return_counts=True)
        return pa.table({"word": rows["word"].take(pa.array(a[first])), "n_near": counts, "form": rows["word"].take(pa.array(b[first])), "form_n": n[b[first]]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*held, batch] if batch else held) if held or batch else None
            if rows:
                # Rows of the last pair wait for those that may follow.
                pair = rows["pair"].to_numpy()
                whole = len(pair) if batch is None else int(np.argmax(pair == pair[-1]))
                if whole:
                    yield from summed(rows.slice(0, whole)).to_batches()
                held = rows.slice(whole).to_batches()

    met = _meetings(words).repartition("pair").sortWithinPartitions("longer", "pair")
    partial = met.mapInArrow(compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of ``form``s that begins at ``word``.
    Counts rise along a chain, so it has an end; each round doubles the steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, min_ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``docs.text`` that
    has ``min_length`` letters and ``min_count`` occurrences or more.

    ``n`` counts its occurrences and ``n_near`` the other such words that are one
    inserted, deleted or replaced letter away. ``form`` is the most frequent of
    them if it is at least ``min_ratio`` times as frequent, with its count in
    ``form_n``; otherwise both are NULL. ``root`` follows the forms to the last
    and is the word itself where there is none. NULL and empty texts have no
    words; repeated rows count each time.
    """
    if min_length < PLACES or min_ratio < 2:
        raise ValueError(f"words need {PLACES} letters and forms twice the count at least")
    words = materialize(count_words(docs, min_length, min_count), "word-counts")
    near = materialize(near_words(words), "near-words")
    usual = F.col("form_n") >= F.col("n") * min_ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    found = materialize(found, "word-forms")
    joined = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
