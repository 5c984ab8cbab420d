"""Held-out accuracy of the classifiers on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest

from orderlens.llm.quality_classifier import score_quality
from orderlens.llm.toxicity import Features, score_toxicity

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "shi", "po", "ver", "un"]
#: Invented abuse; the classifier must learn these words from the labels.
ABUSE = ["grobnok", "grobnash", "grobnul", "zartig"]


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4)))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(1600):
        words = [word(rng) for _ in range(rng.randrange(20, 90))]
        toxic, good = rng.random() < 0.2, rng.random() < 0.8
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
        if not good:
            words = [w + rng.choice(["%%%", "$$$", "&&&"]) if rng.random() < 0.7 else w for w in words]
        docs.append((i, " ".join(words), i))
        labels.append((i, int(good), int(toxic)))
    docs += [(9001, None, 0), (9002, "", 0), (None, "ka lo", 0), docs[5], (9003, "ka " * 50_000, 0)]
    labels += [(None, 1, 1), (3, None, None), labels[7]]
    return spark.createDataFrame(docs, "doc_id bigint, text string, score int"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), labels


@pytest.mark.parametrize("scorer, column", [(score_quality, 1), (score_toxicity, 2)])
def test_held_out_accuracy(labelled, scorer, column):
    docs, labels, known = labelled
    rows = scorer(docs, labels).collect()
    truth = {r[0]: r[column] for r in known if r[column] is not None}
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows if r.doc_id is not None)
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)


@pytest.mark.parametrize("scorer", [score_quality, score_toxicity])
def test_without_labels(labelled, scorer):
    docs, labels, _ = labelled
    assert len({r.score for r in scorer(docs, labels.limit(0)).collect()}) == 1
    assert scorer(docs.limit(0), labels).collect() == []


def test_features_see_disguise_and_second_person():
    plain, near, hidden = (Features({"idiot": 5.0})(t) for t in (b"the idiot went home", b"you idiot went home", b"the 1d.iot went home"))
    assert plain[0] == near[0] == hidden[0] == 1
    assert near[4] == 1.0 and plain[4] == 0.0
    assert hidden[8] > plain[8]
