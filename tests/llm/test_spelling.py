"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_length=7, min_count=2, ratio=10):
    runs = [r.translate({c: c + 32 for c in range(65, 91)}) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(r for r in runs if len(r) >= min_length).items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out)


def texts():
    """Invented words with typing errors, some of them errors of errors."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(6, 14))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaabaaa", "zoneétÿ" * 4, "y" * 3000]
    out = []
    for w in words:
        out += [w] * rng.choice([3, 30, 300])
        for _ in range(6):
            at, kind = rng.randrange(len(w)), rng.randrange(3)
            wrong = w[:at] + ("" if kind == 0 else rng.choice("abcdeé")) + w[at + (kind != 2) :]
            out += [wrong] * rng.choice([1, 2, 3, 25])
            out += [wrong + "e"] * 2
    rng.shuffle(out)
    lines = [" ".join(w.capitalize() if rng.random() < 0.3 else w for w in out[i : i + 40]) for i in range(0, len(out), 40)]
    return lines + [None, "", "short, words 1234567 wörter漢字abcdefg", "Straßen×÷x Straßen×÷x ÀÉÎÕÜÝÞ ÀÉÎÕÜÝÞ", lines[0], lines[0]]


@pytest.mark.parametrize("tile, part, points", [(256, 16_384, 2**20), (7, 5, 90)])
def test_equals_comparison_of_all_words(documents, monkeypatch, tile, part, points):
    """Small tiles and parts lose no pair and count none twice."""
    for name, value in (("TILE", tile), ("PART", part), ("TILE_POINTS", points)):
        monkeypatch.setattr(spelling, name, value)
    rows = texts()
    found = spelling.group_spellings(documents(list(enumerate(rows))))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = sorted(map(tuple, found.collect()))
    assert got == expected(rows)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_common_prefix_and_suffix_find_single_edits():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab", k=rng.randrange(7, 10))) for _ in range(120)})
    data = [w.encode() for w in words]
    for length in (8, 9):
        for place in range(spelling.PLACES):
            near = spelling.near_in_tile(data, data, np.full(len(data), length), np.full(len(data), place))
            for i, j in zip(*np.nonzero(near)):
                assert one_edit(words[i], words[j]) and max(len(words[i]), len(words[j])) == length
    total = sum(int(spelling.near_in_tile(data, data, np.full(len(data), n), np.full(len(data), p)).sum()) for n in (7, 8, 9) for p in range(spelling.PLACES))
    assert total == sum(one_edit(a, b) for a in words for b in words)


def test_no_words(documents):
    assert spelling.group_spellings(documents([(1, "a b c"), (2, None)])).collect() == []
    assert spelling.group_spellings(documents([(1, "a")]).limit(0)).collect() == []
