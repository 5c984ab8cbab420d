"""Shape measures against plain Python, and fences on made-up groups."""

from __future__ import annotations

import re
from collections import Counter

from orderlens.llm.quality_rules import judge


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {p for i, w in enumerate(windows) if counts[w] > 1 for p in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures(documents, odd_rows):
    rows = odd_rows + [(300, "a b c d e " * 3), (301, "x y\n" * 4 + "\n \n"), (302, "a a a a a a a b"), (303, "a b c d"), (304, "1 2 3 4 5 6 2 3 4 5 6 7")]
    found = judge(documents(rows)).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(((r.doc_id, *(r[c] for c in columns)) for r in found), key=str) == sorted(((i, *measures(t)) for i, t in rows), key=str)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_the_group(spark):
    """A third of symbols is normal in one source and junk in the other."""
    plain = " ".join(f"word{i}" for i in range(30))
    marked = " ".join(f"word{i} #" for i in range(30))
    rows = [(i, plain, "en", "prose") for i in range(40)] + [(50 + i, marked, "en", "code") for i in range(40)]
    rows += [(100, marked, "en", "prose"), (101, marked, None, None), (102, None, "en", "prose")]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("kept").collect()}
    assert kept == {*range(40), *range(50, 90), 101}


def test_plain_text_passes_among_marked_ones(spark):
    """Few symbols and repeated lines are no fault where most texts have many."""
    plain = " ".join(f"word{i}" for i in range(30))
    marked = " ".join(f"word{i} #" for i in range(30))
    listed = "\n".join(f"word{i}\n-" for i in range(30))
    rows = [(i, marked, "en", "code") for i in range(40)] + [(50 + i, listed, "en", "lists") for i in range(40)]
    rows += [(100, plain, "en", "code"), (101, plain, "en", "lists")]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("kept").collect()}
    assert kept == {*range(40), *range(50, 90), 100, 101}


def test_word_length_far_from_the_group_fails(spark):
    plain = " ".join(f"word{i}" for i in range(30))
    odd = {100: " ".join("abcdefghijklmnopqrstuvwxyz"), 101: " ".join(f"word{i}" * 3 for i in range(30)), 102: " ".join(f"it{i}" for i in range(30))}
    rows = [(i, plain, "en", "prose") for i in range(40)] + [(i, text, "en", "prose") for i, text in odd.items()]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("kept").collect()}
    assert kept == {*range(40), 102}


def test_empty_table(documents):
    assert judge(documents([(1, "a")]).limit(0)).collect() == []


def test_small_groups_take_the_limits_of_more_documents(spark):
    """A junk text alone in its source, or in its language, sets no limits itself."""
    plain = " ".join(f"word{i}" for i in range(30))
    marked = " ".join(f"word{i} #" for i in range(30))
    rows = [(i, plain, "en", "prose") for i in range(40)] + [(50 + i, marked, "de", "code") for i in range(25)]
    rows += [(100, marked, "en", "rare"), (101, plain, "en", "rare"), (102, marked, "de", "rare"), (103, plain, "fr", None), (104, plain, None, "rare")]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("kept").collect()}
    assert kept == {*range(40), *range(50, 75), 101, 102, 103, 104}
