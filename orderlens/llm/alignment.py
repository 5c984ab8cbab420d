"""Alignment of two tokenizers' tokens over the same texts.

Documents are worked on in chunks, as columns: both lists of token ids are
flattened with the number of their document, segmented sums of the tokens' bytes
give each token's end, and a hash join on document and end brings the ends of both
sides together. Between two neighbouring ends lies just one token of each side:
such a pair is a link, and places where both end cut the text into groups. Each
chunk counts in how many documents a pair is linked, and Spark adds these counts
up. Then every chunk gets back the totals of its own pairs and scores its
documents; for that it keeps the documents as numbers of its different groups.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.bpe import byte_symbols
from orderlens.llm.text import Memo, utf8
from orderlens.sources.tables import materialize

#: Bytes of text in a chunk, and words of which a task remembers the ids.
CHUNK, WORDS = 2 * 2**20, 150_000
#: Bits of a pair's number that hold the second side's id.
SIDE = 20
SPACE = "▁"
DOCUMENT = "doc_id {}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
#: A chunk has a row for each document and one, without the former's columns, that
#: lists its pairs with the documents of each, and the links of each different group.
CHUNK_ROWS = "chunk bigint, groups array<int>, pairs array<bigint>, pair_docs array<bigint>, group_links array<array<int>>"
_apart = re.compile(r"^ |\s | $").search


class Side:
    """One tokenizer. ``spelled`` holds the bytes of every id."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = pa.array(spelled, pa.binary())
        self.sizes = pc.cast(pc.binary_length(self.spelled), pa.int64())
        self.names = pa.array([str(i).encode() for i in range(len(spelled))], pa.binary())
        self.words = Memo(lambda word: np.array(self.encode(word), np.int32).tobytes(), WORDS)

    def encode(self, text: str) -> list[int]:
        """Ids of a text with a space before it."""
        raise NotImplementedError

    def ids(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text, with a space before it. A token never holds a
        space behind another character, so words can be encoded one by one and
        remembered, unless white space stands next to a space or at an end."""
        packed = [np.array(self.encode(t), np.int32).tobytes() if _apart(t) else b"".join(map(self.words.__getitem__, t.split(" "))) if t else b"" for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), np.int32))


class ByteLevel(Side):
    """A byte-level BPE vocabulary, the JSON file of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte = {s: i for i, s in enumerate(byte_symbols())}
        special = {t["id"] for t in json.loads(spec)["added_tokens"]}
        symbols = sorted((i, s) for s, i in self.tokenizer.get_vocab(True).items())
        super().__init__([s.encode() if i in special else bytes(byte[c] for c in s) for i, s in symbols])

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(f" {text}", add_special_tokens=False).ids


class Pieces(Side):
    """A SentencePiece model, which adds the space itself."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        n = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(n)]
        super().__init__([bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def _sides(spec: str, model: bytes) -> tuple[Side, Side]:
    return ByteLevel(spec), Pieces(model)


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values)


def _joined(lists: pa.ListArray, by: bytes) -> pa.Array:
    return pc.binary_join(lists, pa.scalar(by, pa.binary()))


def spelling(ids: pa.ListArray, side: Side) -> pa.Array:
    """The bytes that each list of ids spells."""
    return _joined(pa.ListArray.from_arrays(ids.offsets, side.spelled.take(ids.flatten())), b"")


def token_ends(ids: pa.ListArray, side: Side, name: str) -> pa.Table:
    """``key`` of each token's document and end, and its number under ``name``."""
    flat, doc = ids.flatten(), pc.cast(pc.list_parent_indices(ids), pa.int64())
    total = pc.cumulative_sum(side.sizes.take(flat))
    before = pa.array(np.r_[0, total.to_numpy()][ids.offsets.to_numpy()[:-1]])
    end = pc.subtract(total, before.take(doc))
    return pa.table({"key": pc.add(pc.shift_left(doc, 32), end), name: pa.array(np.arange(len(flat)))})


def align(a: pa.ListArray, b: pa.ListArray, sides: tuple[Side, Side]) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array, np.ndarray]:
    """For all links in order: the document, the tokens' numbers on both sides, and
    whether a group ends. Both sides must spell the same texts."""
    ends = token_ends(a, sides[0], "a").join(token_ends(b, sides[1], "b"), "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
    both = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    # Where only one side ends, the other's token is the next of it to end.
    a_at, b_at = (pc.fill_null_backward(ends[c]).combine_chunks() for c in ("a", "b"))
    return pc.shift_right(ends["key"], 32).combine_chunks(), a_at, b_at, both.combine_chunks()


def _chunk(number: int, doc_ids: pa.Array, texts: list[bytes], sides: tuple[Side, Side]) -> Iterator[dict]:
    """The rows of a chunk of documents."""
    spaced = pa.array([b" " + t if t else b"" for t in texts], pa.binary())
    decoded = [t.decode("utf-8", "replace") for t in texts]
    ids = [side.ids(decoded) for side in sides]
    whole = pc.and_(*(pc.equal(spelling(i, side), spaced) for i, side in zip(ids, sides)))
    # Documents that a side can't spell have no tokens.
    ids = [pc.if_else(whole, i, pa.scalar([], i.type)) for i in ids]
    n_docs = np.arange(len(texts))
    doc, a_at, b_at, last = align(*ids, sides)
    flat = [i.flatten() for i in ids]

    pair = pc.add(pc.shift_left(pc.cast(flat[0].take(a_at), pa.int64()), SIDE), pc.cast(flat[1].take(b_at), pa.int64())).dictionary_encode()
    links = pa.table({"doc": doc, "pair": pair.indices})
    once = links.group_by(["doc", "pair"], use_threads=False).aggregate([])
    partial = once.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")

    at = np.flatnonzero(last.to_numpy(zero_copy_only=False))
    parts = [_joined(_lists(place.take(pa.array(at)).to_numpy() + 1, side.names.take(f)), b",") for place, side, f in zip((a_at, b_at), sides, flat)]
    spelled = pc.binary_join_element_wise(*parts, pa.scalar(b"|", pa.binary()))
    doc_groups, doc_links = (np.searchsorted(d, n_docs, side="right") for d in (doc.to_numpy()[at], doc.to_numpy()))
    shown = _joined(_lists(doc_groups, spelled), b";").to_pylist()
    group = spelled.dictionary_encode()
    _, first = np.unique(group.indices.to_numpy(), return_index=True)

    yield {
        "doc_id": doc_ids, "n_a": pc.list_value_length(ids[0]), "n_b": pc.list_value_length(ids[1]),
        "n_groups": pa.array(np.diff(doc_groups, prepend=0)), "n_links": pa.array(np.diff(doc_links, prepend=0)),
        "groups_sha256": pa.array([hashlib.sha256(s).hexdigest() if s else "" for s in shown]),
        "chunk": pa.array(np.full(len(texts), number)), "groups": _lists(doc_groups, group.indices),
    }
    yield {
        "chunk": pa.array([number]), "pairs": pa.array([pair.dictionary.to_numpy()]), "pair_docs": pa.array([partial["count_all"].to_numpy()]),
        "group_links": _lists(np.array([len(first)]), _lists(at + 1, pair.indices).take(pa.array(first))),
    }


def _scores(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a chunk, scored with the totals of its pairs."""
    totals = totals.sort_by("at")
    listed, docs = rows.filter(pc.is_valid(rows["pairs"])), rows.filter(pc.is_null(rows["pairs"]))
    links, groups = listed["group_links"].combine_chunks().flatten(), docs["groups"].combine_chunks()

    def summed(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values[lists.values.to_numpy()])]
        ends = lists.offsets.to_numpy()
        return total[ends[1:]] - total[ends[:-1]]

    scores = {n: summed(groups, summed(links, totals[n].to_numpy())) for n in ("best", "docs")}
    return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(scores["best"])).append_column("count_sum", pa.array(scores["docs"])).append_column("groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other, for every row:
    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A are the tokens of the text with a space before it in the ``byte_level``
    vocabulary, B those in the ``pieces`` model; both are paths. Groups are the
    shortest runs of A and B tokens with the same bytes. Links are pairs of tokens
    that share bytes. A pair's count is the number of rows where it is linked;
    ``count_sum`` adds it up over the links, and ``n_best`` are the links whose pair
    is the most frequent of its A token. ``groups_sha256`` is a digest of the groups
    as ``a1,a2|b1;a3|b2``. NULL and empty texts, and those that a vocabulary
    can't spell exactly, have no tokens: all counts are 0 and the digest is empty.
    Repeated rows count each.
    """
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{DOCUMENT.format(id_type)}, {CHUNK_ROWS}"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
        for batch in batches:
            texts, start = utf8(batch["text"]), 0
            ends = np.cumsum([*map(len, texts)])
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, side="right")))
                yield batch["doc_id"].slice(start, end - start), texts[start:end]
                start = end

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, kinds = _sides(*shared.value), None
        for i, (doc_ids, texts) in enumerate(chunks(batches)):
            kinds = kinds or _arrow_schema(doc_ids.type)
            for columns in _chunk((TaskContext.get().partitionId() << 32) + i, doc_ids, texts, sides):
                n = len(columns["chunk"])
                yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in kinds], schema=kinds)
            pa.default_memory_pool().release_unused()

    rows = materialize(docs.select("doc_id", "text").mapInArrow(encode, schema), "token-alignment")
    pairs = materialize(rows.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "p")).select("chunk", "at", "p.pairs", "p.pair_docs"), "token-pairs")
    counts = materialize(pairs.groupBy("pairs").agg(F.sum("pair_docs").alias("docs")).withColumn("a", F.shiftright("pairs", SIDE)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    totals = counts.join(highest, "a").select("pairs", "docs", (F.col("docs") == F.col("highest")).cast("bigint").alias("best"))
    result = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return rows.groupBy("chunk").cogroup(pairs.join(totals, "pairs").select("chunk", "at", "docs", "best").groupBy("chunk")).applyInArrow(_scores, result)


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    counts = [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [("groups", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("pair_docs", pa.list_(pa.int64())), ("group_links", pa.list_(pa.list_(pa.int32())))]
    return pa.schema([("doc_id", id_type), *counts, ("groups_sha256", pa.string()), ("chunk", pa.int64()), *lists])
