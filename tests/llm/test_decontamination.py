"""Leaked windows against a search through all windows of all items."""

from __future__ import annotations

import re

import pytest

from orderlens.llm import decontamination
from orderlens.llm.decontamination import find_leaks, remove_leaks


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, window):
    out = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            size = min(window, len(wanted))
            grams = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i : i + size]) in grams:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out.append((doc_id, len(have), sorted(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


@pytest.fixture
def items(odd_rows):
    """Test items made up from pieces of the documents, short and odd ones among them."""
    long = odd_rows[-5][1].split()
    return [
        (1, " ".join(long[100:140])), (10, "Well, " + " - ".join(long[120:131])), (2, "one! TWO"), (3, "néta"), (4, None), (5, " .,; "),
        (6, " ".join(odd_rows[3][1].split()[:25])), (6, " ".join(odd_rows[3][1].split()[:25])), (None, "own 3"), (7, "words that no document has"),
    ]


@pytest.mark.parametrize("block_bytes", [2**25, 4000])
def test_equals_search_through_all_windows(spark, documents, odd_rows, items, monkeypatch, block_bytes):
    """A benchmark larger than one block gives the same result."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = odd_rows + [(300, "x " + items[1][1].upper() + " y"), (301, "One; two"), (302, "one1 two")]
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id bigint, text string"), 10, ["doc_id", "count"])
    assert found.columns == ["doc_id", "count", "n_words", "leaked_spans", "leaked_items"]
    got = [(r.doc_id, r.n_words, [p for s in r.leaked_spans for p in range(s.start, s.end)], r.leaked_items) for r in found.collect()]
    assert sorted(got, key=str) == expected(rows, items, 10)


def test_spans_are_cut_and_leaked_documents_go(spark, documents):
    item = "the answer to this question is neither yes nor no but perhaps"
    rows = [(1, f"Before it: \"{item.title()}\", after it. " + "More words follow. " * 5), (2, item), (3, "clean text"), (4, None), (5, "")]
    docs = documents(rows)
    left = remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert left.schema == docs.schema
    assert {r.doc_id: r.text for r in left.collect()} == {1: 'Before it: "", after it. ' + "More words follow. " * 5, 3: "clean text", 4: None, 5: ""}


def test_without_items_or_documents(spark, documents, odd_rows):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = documents(odd_rows)
    assert find_leaks(docs, none).where("size(leaked_spans) > 0").count() == 0
    assert remove_leaks(docs, none).count() == len(odd_rows)
    assert find_leaks(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id bigint, text string")).collect() == []
