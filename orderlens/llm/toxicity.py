"""Toxicity scores from boosted trees over a few dense features.

The labelled sample has three parts. From the first, a lexicon of insults is
learnt: words and word beginnings that stand in many toxic and hardly any other
documents, besides a short fixed list. The features say how dense and strong lexicon words are, how
near they stand to a second person, and how much the text shouts, punctuates
and disguises words. The second part trains the trees, and the third, which
neither has seen, calibrates their scores by isotonic regression.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash
from orderlens.llm.labels import held_out, training_rows
from orderlens.llm.text import Memo, slices, utf8
from orderlens.sources.tables import materialize

INSULTS = "bastard clown coward creep disgusting dumb fool idiot imbecile jerk liar loser moron pathetic pig scum stupid trash vermin worthless".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros vuestro".split()
#: Digits that stand for letters in disguised words.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Lengths of the word beginnings that the lexicon holds.
STEMS = (4, 5)
#: A lexicon entry stands in this share of toxic documents, in this many at
#: least, and its log-odds of a toxic document are this high. So the lexicon is at
#: most as long as a document's words divided by that share.
MIN_SHARE, MIN_DOCS, MIN_WEIGHT, GIVEN_WEIGHT = 0.03, 4, 3.0, 6.0

_plain = bytes.maketrans("".join(DISGUISE).encode(), "".join(DISGUISE.values()).encode())
_marks = string.punctuation.encode()
_capitals = string.ascii_uppercase.encode()
_disguised = re.compile(rb"[A-Za-z](?:\d+|[*@$!.\-_#]+)[A-Za-z]").findall


def _beginnings(words: Column, length: int) -> Column:
    return F.transform(words, lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Weights of words and of beginnings (marked ``*``) from ``text, label``."""
    words = F.split(F.lower(F.regexp_replace("text", r"[^\p{L}]+", " ")), " ")
    entries = [words, *(_beginnings(words, n) for n in STEMS)]
    docs = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = docs.get(1, 0), docs.get(0, 0)
    seen = (
        rows.select("label", F.explode(F.array_distinct(F.concat(*entries))).alias("entry")).groupBy("entry")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    strong = seen.where((F.col("toxic") >= max(MIN_DOCS, MIN_SHARE * toxic)) & (weight >= MIN_WEIGHT) & (F.length("entry") > 2))
    found = strong.select("entry", weight.alias("weight")).collect()
    return {w: GIVEN_WEIGHT for w in INSULTS} | {r.entry: r.weight for r in found}


class Features:
    """Dense features of a text under a lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.second = lexicon, {w.encode() for w in SECOND_PERSON}
        self.weights = Memo(self._weight)

    def __reduce__(self):
        return Features, (self.lexicon,)

    def _weight(self, word: bytes) -> float:
        """The word's weight in the lexicon, 0 outside it, -1 for a second person."""
        if word in self.second:
            return -1.0
        text = word.decode("utf-8", "replace")
        return max(self.lexicon.get(entry, 0.0) for entry in (text, *(f"{text[:n]}*" for n in STEMS)))

    def __call__(self, text: bytes) -> list[float]:
        words = text.decode("utf-8", "replace").lower().encode().translate(_plain, _marks).split()
        weights = np.fromiter(map(self.weights.__getitem__, words), float, len(words))
        hits, second = np.flatnonzero(weights > 0), np.flatnonzero(weights < 0)
        near = 0.0
        if len(hits) and len(second):
            after = np.searchsorted(second, hits)
            gaps = np.minimum(np.abs(second[np.minimum(after, len(second) - 1)] - hits), np.abs(second[np.maximum(after - 1, 0)] - hits))
            near = 1 / gaps.min()
        size = max(1, len(text))
        return [
            float(len(hits)), len(hits) / max(1, len(words)), weights[hits].max(initial=0), weights[hits].sum() / max(1, len(words)), near,
            (len(text) - len(text.translate(None, _capitals))) / size, (len(text) - len(text.translate(None, _marks))) / size,
            text.count(b"!") / size, len(_disguised(text)) / max(1, len(words)), float(np.log1p(len(words))),
        ]


def with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows without their text, with ``features`` as a vector."""
    shared = rows.sparkSession.sparkContext.broadcast(Features(lexicon))
    rest = [c for c in rows.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = pa.array([shared.value(text) for text in utf8(batch["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), features], [*rest, "values"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in rest)
    return rows.mapInArrow(measure, f"{kinds}, values array<double>").select(*rest, array_to_vector("values").alias("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_train_docs: int = 24_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; ``score`` is the
    chance of ``labels.toxic`` 1.

    At most about ``max_train_docs`` labelled documents are learnt from. NULL
    and empty texts have features of zero. If the labels learnt from are all
    alike or none, their value, or 0, is everyone's score. Repeated rows score
    alike.
    """
    docs = docs.select("doc_id", "text")
    rows = materialize(training_rows(docs, labels, "toxic", max_train_docs).withColumn("part", uniform_hash(0, "part", "doc_id") % 3), "toxicity-sample")
    result = ["doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")]
    kinds = rows.groupBy("part", "label").count().count()
    if kinds < 6:
        only = rows.agg(F.avg("label")).first()[0] or 0.0
        return docs.withColumn("score", F.lit(float(only))).select(*result)
    lexicon = learn_lexicon(rows.where("part = 0"))
    known = materialize(with_features(rows, lexicon), "toxicity-features").coalesce(4)
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("part = 1"))

    def chance(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("chance", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    calibrated = IsotonicRegression(featuresCol="chance", labelCol="label").fit(chance(known.where("part = 2")))
    return calibrated.transform(chance(with_features(docs, lexicon))).withColumnRenamed("prediction", "score").select(*result)
