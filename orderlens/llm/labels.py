"""Labelled documents for training, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import bounded_sample

FOLDS, HELD_OUT = 4, 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the row's label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """``doc_id, text, label`` of about ``max_docs`` labelled documents, or all if
    fewer. Rows without an id or label, and held-out rows, take no part."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    chosen = bounded_sample(known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), "doc_id", max_docs)
    return docs.select("doc_id", "text").join(chosen, "doc_id")
