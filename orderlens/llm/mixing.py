"""Mixing a corpus to target weights by iterative proportional fitting.

Words are counted per cell of source, language and topic. The cells' weights
are raked to one margin after the other until all margins match their targets,
or until more sweeps bring them no closer; then every row tells by how much its
own are missed. A cell's weight over its words is the rate at which its documents
are drawn.
Documents of rare cells may be drawn more than once.
Everything runs as column expressions on the table of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.hashing import uniform_hash
from orderlens.llm.quality_rules import split_words
from orderlens.sources.tables import materialize

MARGINS = ("source", "lang", "topic")
#: What marks a topic; the first that matches counts, ``general`` if none does.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "contact": r"[\w.]+@[\w.]+|\+?\d[\d ()-]{8,}\d",
    "web": r"(?i)https?://|www\.|</\w+>",
}
#: Targets, where none are given, flatten the natural shares by this power.
FLATTEN = 0.8
#: The part of all words by which a value may miss its target.
TOLERANCE = 1e-4
#: The targets can't be met if this many sweeps leave so much of what is missing.
SWEEPS_AT_ONCE, STALLED = 3, 0.99


def with_cells(docs: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, the margins and ``n_words`` of every row; NULL margins become
    ``unknown``."""
    topic = F.lit("general")
    for name, pattern in reversed((topics or TOPICS).items()):
        topic = F.when(F.col("text").rlike(pattern), name).otherwise(topic)
    source, lang = (F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in ("source", "lang"))
    return docs.select("doc_id", source, lang, topic.alias("topic"), F.size(split_words(F.col("text"))).cast("bigint").alias("n_words"))


def natural_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """``margin, target``: the margin's shares of all words, flattened."""
    return cells.groupBy(margin).agg(F.pow(F.sum("words"), F.lit(power)).alias("target"))


def fit(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``: their words raked so that each margin's shares
    equal its targets, which are scaled to a sum of one. Values without a target
    get weight 0. ``missed_by`` is the greatest difference that is left between
    the cell's source, language or topic and its target, as a part of all words:
    cells that don't exist can make targets impossible."""
    total = cells.agg(F.sum("words")).first()[0] or 0
    for margin in MARGINS:
        wanted = targets[margin].join(cells.select(margin).distinct(), margin, "left_semi")
        sum_ = wanted.agg(F.sum("target")).first()[0] or 1
        cells = cells.join(wanted.select(margin, (F.col("target") / sum_ * total).alias(f"to_{margin}")), margin, "left").na.fill(0, [f"to_{margin}"])
    cells = materialize(cells.withColumn("weight", F.col("words").cast("double")), "mix-cells")
    before = float("inf")
    while True:
        for _ in range(SWEEPS_AT_ONCE):
            for margin in MARGINS:
                share = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.when(share > 0, F.col("weight") * F.col(f"to_{margin}") / share).otherwise(0.0))
        missed = [F.abs(F.sum("weight").over(Window.partitionBy(m)) - F.col(f"to_{m}")) for m in MARGINS]
        cells = materialize(cells.withColumn("missed_by", F.greatest(*missed) / (total or 1)), "mix-cells")
        off = cells.agg(F.max("missed_by")).first()[0] or 0.0
        if off <= TOLERANCE or off >= before * STALLED:
            return cells.select(*MARGINS, "words", "weight", "missed_by")
        before = off


def mix(docs: DataFrame, keep: float = 0.8, targets: dict[str, DataFrame] | None = None, topics: dict[str, str] | None = None, seed: int = 0) -> DataFrame:
    """``doc_id, source, lang, topic, n_words, probability, drawn, draws, missed_by``
    of every row.

    ``keep`` is the share of all words to draw. A document's rate is ``keep``
    times its cell's weight over the cell's words. It is drawn as often as the
    rate's whole part says, and once more with the chance that its fraction
    gives, so the words of all ``draws`` meet the targets on average, those of
    rare cells too. ``probability`` is the chance of at least one draw. A hash of
    the seed and the ``doc_id`` decides, so repeated rows are drawn together.
    ``targets`` maps a margin to a table ``margin, target`` of relative weights.
    Documents without words can't bear weight; their rate is ``keep``. Where no
    weights meet all targets, as when a language has more than its only source
    may, ``missed_by`` says how far off the row's margins are; it is 0.0001 of all
    words at most otherwise, and NULL for rows without words in any cell.
    """
    rows = materialize(with_cells(docs, topics), "mix-documents")
    cells = materialize(rows.where("n_words > 0").groupBy(*MARGINS).agg(F.sum("n_words").alias("words")), "mix-cells")
    fitted = fit(cells, {m: (targets or {}).get(m) or natural_targets(cells, m) for m in MARGINS})
    rates = fitted.select(*MARGINS, (F.col("weight") / F.col("words") * keep).alias("rate"), "missed_by")
    rate = F.when(F.col("n_words") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(keep)
    at = uniform_hash(seed, "mix", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) / float(2**52)
    draws = F.floor("rate") + (at < F.col("rate") - F.floor("rate")).cast("int")
    return (
        rows.join(rates, list(MARGINS), "left").withColumn("rate", rate).withColumn("draws", draws.cast("int"))
        .select("doc_id", *MARGINS, "n_words", F.least(F.lit(1.0), "rate").alias("probability"), (F.col("draws") > 0).alias("drawn"), "draws", "missed_by")
    )
