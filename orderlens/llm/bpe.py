"""Byte-pair encoding of whole texts, and decoding.

The vocabulary is a JSON file of the ``tokenizers`` library: byte-level BPE
behind a normalizer of NFC, white space and lower case, with a mark on the last
symbol of a word. Merges of one word are found with a segment tree over the
ranks of its neighbouring pairs: the root holds the lowest rank, the way down
leads to its leftmost place, and a merge updates three leaves.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderlens.llm.text import Memo, slices, utf8

#: Rank of a pair that doesn't merge.
NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable
    Latin-1, otherwise the next one from U+0100 on."""
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare)) for b in range(256)]


class PairRanks:
    """Segment tree of minima over the ranks of neighbouring pairs."""

    def __init__(self, ranks: list[int]):
        self.size = size = 1 << len(ranks).bit_length()
        self.tree = [NEVER] * size + ranks + [NEVER] * (size - len(ranks))
        tree = self.tree
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right

    def leftmost_lowest(self) -> int:
        tree, size, i = self.tree, self.size, 1
        lowest = tree[1]
        while i < size:
            i *= 2
            if tree[i] != lowest:
                i += 1
        return i - size

    def update(self, ranks: tuple[tuple[int, int], ...]) -> None:
        """Sets the ranks at some places, from left to right, and brings the
        minima above them up to date."""
        tree, size = self.tree, self.size
        for at, rank in ranks:
            tree[size + at] = rank
        first, last = size + ranks[0][0] >> 1, size + ranks[-1][0] >> 1
        while last:
            for i in range(first, last + 1):
                left, right = tree[2 * i], tree[2 * i + 1]
                tree[i] = left if left < right else right
            first, last = first >> 1, last >> 1


class Tokenizer:
    """Encodes and decodes with the vocabulary in ``text``, the file's JSON."""

    def __init__(self, text: str):
        self.text, spec = text, json.loads(text)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None:
            raise ValueError("this vocabulary needs another normalizer, model or decoder")
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.inner, self.last = ([vocab[s + suffix] for s in byte_symbols()] for suffix in ("", end))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k.encode(): array("i", [v]).tobytes() for k, v in special.items()}
        self.special_pattern = regex.compile(b"(" + b"|".join(map(regex.escape, self.special)) + b")") if special else None
        symbols = {i: s for s, i in [*vocab.items(), *special.items()]}
        self.symbols = pa.array([symbols.get(i, "") for i in range(max(symbols) + 1)])
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words, self.chunks = Memo(self._encode_word), Memo(self._encode_chunk, 200_000)

    def __reduce__(self):
        return Tokenizer, (self.text,)

    def _encode_word(self, word: str) -> bytes:
        """The word's ids as packed 32-bit numbers."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n, ranks, merged = len(ids), self.ranks, self.merged
        pairs = PairRanks([ranks.get(pair, NEVER) for pair in zip(ids, ids[1:])])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (rank := pairs.tree[1]) < NEVER:
            i = pairs.leftmost_lowest()
            gone, left = after[i], before[i]
            ids[i], ids[gone], after[i] = merged[rank], -1, after[gone]
            here = NEVER
            if (right := after[i]) < n:
                before[right] = i
                here = ranks.get((ids[i], ids[right]), NEVER)
            changed = (i, here), (gone, NEVER)
            pairs.update(changed if left < 0 else ((left, ranks.get((ids[left], ids[i]), NEVER)), *changed))
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Packed ids of a piece of text without ASCII white space."""
        if chunk.isalpha():  # ASCII letters only: one word in normal form
            return self.words[chunk.lower().decode()]
        text = unicodedata.normalize("NFC", chunk.decode("utf-8", "replace")).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.word_pattern.findall(text)))

    def encode(self, text: bytes) -> np.ndarray:
        """The text's ids. Strings of special tokens become those tokens."""
        parts = [text]
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
        packed = (self.special[p] if p in self.special else b"".join(map(self.chunks.__getitem__, p.split())) for p in parts)
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.symbols.take(ids.flatten())), " ")


def load_tokenizer(path: str) -> Tokenizer:
    with open(path, encoding="utf-8") as file:
        return Tokenizer(file.read())


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, ids`` for every row; a NULL or empty text has no ids. Repeated
    rows and rows without a ``doc_id`` are encoded like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            ids = [shared.value.encode(text) for text in utf8(batch["text"])]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, ids, text``: the text that the ids spell, special tokens
    included, as symbols with a space between them."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], shared.value.decode(batch["ids"])], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
