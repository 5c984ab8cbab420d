"""Small documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, count int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from ``(doc_id, text)`` pairs. The column
    ``count`` clashes with names that aggregations like to use."""

    def make(rows, partitions: int = 3):
        full = [(i, t, (None, "en", "de")[k % 3], "src0" if k % 2 else None, None if t is None else len(t), k) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, shared lines and passages, white space of many kinds, NULL and
    empty texts, one long text, and repeated rows."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né") for b in ("", "ta", "ru.", "SHI", "*")]
    passage = " ".join(rng.choices(words, k=30))
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(30)]
    rows += [(30 + i, f"{rows[i][1]}\n  Shared LINE \n{passage}\n\nown {i}") for i in range(12)]
    rows += [(50 + i, passage + " x" * i) for i in range(4)]
    rows += [(60, None), (61, ""), (62, " \t\n\x0b "), (63, "\xa0one\x85two three\x1cfour"), (64, passage), (65, f"{passage} {passage}")]
    rows += [(70, " ".join(rng.choices(words, k=20_000))), rows[31], rows[31], (None, passage), (None, None)]
    return rows
