"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, tables) and returns the documents it keeps, in
the columns it got; mixing may repeat some. The last returns their token ids. ``run`` writes every
stage's result to the shared folder before the next begins, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, queries
from orderlens.llm.line_dedup import dedup_lines
from orderlens.llm.mixing import mix
from orderlens.llm.quality_rules import judge
from orderlens.llm.simhash import near_duplicates
from orderlens.sources.tables import materialize, read_table


def _without(docs: DataFrame, verdicts: DataFrame, rejected) -> DataFrame:
    """The documents without those whose verdict is ``rejected``. Rows without a
    ``doc_id`` stay."""
    return docs.join(verdicts.where(rejected).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, judge(docs), ~F.col("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, which only the
    first of them keeps: a text with many copies stays whole once."""
    return dedup_lines(docs, keep_first=True).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest ``doc_id``, of each group of near copies."""
    return _without(docs, near_duplicates(docs, shingle_words=3, distance=2), F.col("doc_id") != F.col("component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A draw of documents whose sources, languages and topics are balanced. Those
    drawn more than once are repeated. Rows that share a ``doc_id`` follow the one
    drawn least; rows without one stay."""
    draws = mix(docs).groupBy(F.col("doc_id").alias("__drawn_doc")).agg(F.min("draws").alias("__draws")).where("__draws != 1")
    times = F.coalesce("__draws", F.lit(1))
    drawn = docs.join(draws, F.col("doc_id") == F.col("__drawn_doc"), "left")
    return drawn.withColumn("__draw", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, ids``: the documents' token ids, with digests of the ids and of
    the text they decode to."""
    tokenizer = bpe.load_tokenizer(queries.tokenizer_path())
    return queries.token_digests(bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
