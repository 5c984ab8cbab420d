"""Fingerprints and groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from orderlens.llm import simhash


def fingerprint(text, n=3):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, distance):
    """The smallest id that each id reaches."""
    label = {i: i for i, _ in codes}
    links = [(a, b) for a, x in codes for b, y in codes if a < b and (x ^ y).bit_count() <= distance]
    for _ in codes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_documents(documents, odd_rows):
    rows = [(i, t) for i, t in odd_rows if i is not None]
    rows += [(200 + i, " ".join(["same words all over"] * 40 + ["end"] * i)) for i in range(6)]
    found = simhash.near_duplicates(documents(rows)).collect()
    codes = {(i, fingerprint(t)) for i, t in rows}
    label = groups(sorted(codes), 2)
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((i, fingerprint(t), label[i]) for i, t in rows)


def test_common_band_is_split(spark, monkeypatch):
    """Codes that differ in few bits share bands; parts and tiles lose no link."""
    monkeypatch.setattr(simhash, "PART", 20)
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(3)
    codes = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(150)}
    codes = list(enumerate(sorted(codes)))
    frame = spark.createDataFrame([(i, c - (c >> 63 << 64)) for i, c in codes], "node bigint, fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.near_links(frame, 2).collect()]
    by_id = dict(codes)
    assert all((by_id[a] ^ by_id[b]).bit_count() <= 2 for a, b in links)
    label = {i: i for i in by_id}
    for _ in codes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == groups(codes, 2)


def test_rows_without_id_and_empty_table(documents):
    found = simhash.near_duplicates(documents([(None, "a b c"), (4, "A  b c"), (None, "else where")])).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in found) == ["(4, 4)", "(None, 4)", "(None, None)"]
    assert simhash.near_duplicates(documents([(1, "a")]).limit(0)).collect() == []


def test_links_of_a_tile_form_a_forest():
    codes = np.array(sorted([0, 1, 2, 3, 7, 2**40, 2**40 + 1], key=int.bit_count), np.uint64)
    pairs = [(a, b) for left, right in simhash.tile_links(codes, 1) for a, b in zip(left, right)]
    assert len(pairs) == len(codes) - 1
