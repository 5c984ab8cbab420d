"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and pairs are hashed
into a fixed number of weights, where all pairs of equal tokens share one. Shards of a bounded sample are each trained
with follow-the-regularised-leader updates and their weights averaged. A text's
score is the sparse dot product of its n-gram counts with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labels import held_out, training_rows
from orderlens.llm.text import MULTIPLIER, Memo, slices, utf8

WEIGHT_BITS = 18
#: Step size, its damping, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.5
EPOCHS = 4
SHARD_DOCS = 4000

_tokens = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+").findall
_codes = Memo(xxhash.xxh3_64_intdigest)


def ngrams(text: bytes) -> np.ndarray:
    """The weight that each token, each pair of neighbours and each echo (a token
    equal to the last or last but one) falls on; the last weight is the bias."""
    tokens = _tokens(text)
    codes = np.fromiter(map(_codes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = codes[:-1] * MULTIPLIER + codes[1:]
    pairs[codes[:-1] == codes[1:]] = 0
    echoes = np.ones((codes[:-2] == codes[2:]).sum(), np.uint64) << np.uint64(63)
    return (np.concatenate([codes, pairs, echoes]) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def probability(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after a few passes over ``(n-grams, label)`` pairs."""
    counted = []
    for grams, label in examples:
        at, counts = np.unique(grams, return_counts=True)
        counted.append((np.append(at, 1 << WEIGHT_BITS), np.append(counts / np.sqrt(max(1, len(grams))), 1.0), label))
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)
    leader = lambda z, n: np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)
    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(len(counted)):
            at, x, label = counted[i]
            weights = leader(z[at], n[at])
            slope = (probability(weights @ x) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * weights
            n[at] += slope**2
    return leader(z, n).astype(np.float32)


def fit(rows: DataFrame) -> np.ndarray:
    """The average weights of the shards of ``doc_id, text, label``."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted((doc, ngrams(text).tobytes(), label) for b in slices(batches) for doc, text, label in zip(b["doc_id"].to_pylist(), utf8(b["text"]), b["label"].to_pylist()))
        if examples:
            weights = train([(np.frombuffer(grams, np.int64), label) for _, grams, label in examples])
            yield pa.RecordBatch.from_pydict({"docs": pa.array([len(examples)], pa.int64()), "weights": [weights.tobytes()]})

    shards = max(1, rows.count() // SHARD_DOCS)
    found = rows.repartition(shards, "doc_id").mapInArrow(shard, "docs bigint, weights binary").collect()
    total = sum(r.docs for r in found)
    return sum((np.frombuffer(r.weights, np.float32) * (r.docs / total) for r in found), np.zeros((1 << WEIGHT_BITS) + 1, np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_train_docs: int = 24_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; ``score`` is the
    chance of ``labels.quality`` 1.

    At most about ``max_train_docs`` labelled documents are learnt from. NULL
    and empty texts score as the bias says, and 0.5 comes out everywhere if
    nothing is labelled. Repeated rows score alike.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(training_rows(docs, labels, "quality", max_train_docs)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = weights.value
        for batch in slices(batches):
            grams = map(ngrams, utf8(batch["text"]))
            scores = [float(probability(values[g].sum(dtype=float) / np.sqrt(max(1, len(g))) + values[-1])) for g in grams]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
