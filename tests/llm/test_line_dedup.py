"""Line removal against a plain count of lines."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from orderlens.llm import line_dedup
from orderlens.llm.line_dedup import RepeatFilter, SeenFilter, dedup_lines, filter_size, repeat_filter


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def expected(rows, min_docs):
    seen = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or seen[key(x)] < min_docs]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("piece_bits, max_bits", [(2**25, 2**30), (2**12, 2**30), (64, 64)])
def test_equals_plain_count(documents, odd_rows, monkeypatch, piece_bits, max_bits):
    """Many pieces change nothing, nor does a full filter, which suspects every line."""
    monkeypatch.setattr(line_dedup, "PIECE_BITS", piece_bits)
    monkeypatch.setattr(line_dedup, "MAX_BITS", max_bits)
    rows = [r for r in odd_rows if r[0] is not None]
    docs = documents(rows, 20)
    kept = dedup_lines(docs, min_docs=10)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = sorted((tuple(r) for r in kept.select("doc_id", "n_lines", "n_dropped", "text").collect()), key=str)
    assert found == expected(rows, 10)


def test_first_document_may_keep_its_lines(documents):
    docs = documents([(i, f"own {i}\nshared") for i in range(5)])
    kept = {r.doc_id: r.text for r in dedup_lines(docs, min_docs=3, keep_first=True).collect()}
    assert kept == {0: "own 0\nshared"} | {i: f"own {i}" for i in range(1, 5)}


def test_rows_without_id_and_empty_table(documents):
    kept = dedup_lines(documents([(None, "a\nb"), (None, "a"), (1, "a")]), min_docs=3).collect()
    assert sorted((r.text for r in kept)) == ["", "", "b"]
    assert dedup_lines(documents([(1, "a")]).limit(0)).collect() == []


def test_filter_tells_repeats():
    seen = SeenFilter(2**16)
    seen.add(np.array([1, 2, 2], np.uint64))
    seen.add(np.array([1, 3], np.uint64))
    from orderlens.llm.line_dedup import _bits

    assert [bool(seen.twice[_bits(np.array([h], np.uint64), 2**16)].all()) for h in (1, 2, 3)] == [True, True, False]


def test_few_of_many_different_lines_are_suspected(documents, monkeypatch):
    """The filter grows with the lines, here in pieces: all repeated lines are
    suspected, and hardly any of the others."""
    monkeypatch.setattr(line_dedup, "PIECE_BITS", 2**18)
    docs = documents([(i, "\n".join([f"line {j} of {i}" for j in range(400)] + [f"shared {i % 50}"])) for i in range(500)], 20)
    pieces, size = filter_size(docs)
    assert pieces > 1 and pieces * size >= 12 * 500 * 401
    seen = RepeatFilter(repeat_filter(docs, 1, pieces, size), size)

    def suspected(lines):
        return seen.suspects(np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in lines], np.uint64))

    assert suspected([f"shared {i}" for i in range(50)]).all()
    assert suspected([f"line {j} of {i}" for i in range(500) for j in range(400)]).mean() < 0.02
