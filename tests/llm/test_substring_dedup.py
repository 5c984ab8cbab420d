"""Passage removal against a search through all earlier windows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from orderlens.llm import substring_dedup


def expected(rows, window):
    docs = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in docs:
        for p in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[p : p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in docs:
        gone = set()
        for p in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[p : p + window])] < i:
                gone.update(range(p, p + window))
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, held, part", [(7, 500_000, 5_000), (20, 40, 2)])
def test_equals_brute_force(documents, odd_rows, monkeypatch, window, held, part):
    monkeypatch.setattr(substring_dedup, "HELD", held)
    monkeypatch.setattr(substring_dedup, "PART", part)
    found = substring_dedup.remove_repeats(documents(odd_rows), window)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(odd_rows, window)


def test_passage_that_many_documents_share(documents, monkeypatch):
    """The passage stays in its first document alone, whatever steps it takes."""
    monkeypatch.setattr(substring_dedup, "HELD", 60)
    monkeypatch.setattr(substring_dedup, "PART", 3)
    passage = " ".join(f"shared{i}" for i in range(25))
    rows = [(i, f"own{i} {passage} end{i}") for i in range(60, 0, -1)]
    found = substring_dedup.remove_repeats(documents(rows), 12)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, 12)


@pytest.mark.parametrize("tree", [1, 7, 50, 10_000])
def test_tree_depths_and_earliest_documents(monkeypatch, tree):
    """Groups of every size give the depths and documents of a plain comparison."""
    monkeypatch.setattr(substring_dedup, "TREE", tree)
    rng, window = np.random.default_rng(3), 4
    words, starts = rng.integers(0, 3, 400).astype(np.uint64), np.arange(397)
    docs = rng.integers(0, 50, len(starts))
    keys = [tuple(words[s : s + window]) for s in starts]
    least = {k: min(d for d, other in zip(docs, keys) if other == k) for k in set(keys)}
    assert substring_dedup.earliest_documents(words, starts, docs, window).tolist() == [least[k] for k in keys]
    seen = []
    for group, shared in substring_dedup.prefix_groups(words, starts, window):
        assert len({keys[i][:shared] for i in group}) == 1
        assert len(group) <= tree or shared == window
        order, depths = substring_dedup.suffix_tree(words, starts[group], window, shared)
        leaves = [keys[i] for i in group[order]]
        common = [next((i for i in range(window) if a[i] != b[i]), window) for a, b in zip(leaves, leaves[1:])]
        assert depths.tolist() == common
        seen += group.tolist()
    assert sorted(seen) == starts.tolist()


def test_same_id_with_other_text_and_empty_table(documents):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (2, text), (2, "a b " + text), (2, "short")]
    found = substring_dedup.remove_repeats(documents(rows), 10).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, text), (2, ""), (2, "a b"), (2, "short")]
    assert substring_dedup.remove_repeats(documents(rows).limit(0), 10).collect() == []
