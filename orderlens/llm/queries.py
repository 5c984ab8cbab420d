"""Each operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import alignment, bpe, decontamination, line_dedup, mixing, neighbours, quality_classifier, quality_rules, sharding, simhash, substring_dedup, toxicity
from orderlens.sources.tables import fresh_dir, read_table


def tokenizer_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without lines that ten or more share."""
    kept = line_dedup.dedup_lines(read_table(spark, tables, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    tokenizer = bpe.load_tokenizer(tokenizer_path())
    encoded = bpe.encode_documents(read_table(spark, tables, "documents"), tokenizer)
    return token_digests(bpe.decode_documents(encoded, tokenizer))


def token_digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Count and digests of ``ids`` and ``text``, with the columns ``more``."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"), *more)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance in a mix with flattened margins, and the draw."""
    return mixing.mix(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all."""
    return neighbours.neighbours_of_every(read_table(spark, tables, "embeddings"), step=50, k=5)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 50-word passages seen earlier."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance of being toxic."""
    return toxicity.score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality measures and whether it passes the rules."""
    judged = quality_rules.judge(read_table(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's chance of being of high quality."""
    return quality_classifier.score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shard, none with more than 16 MiB of text; the shards are
    written as folders of documents."""
    path = f"{fresh_dir(spark, 'document-shards')}/shards"
    return sharding.write_shards(read_table(spark, tables, "documents"), path, max_bytes=16 * 2**20).select("doc_id", "n_bytes", "shard")


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each document, and how usual
    the pairs of tokens are that meet there."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokens(read_table(spark, tables, "documents"), *files)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), window=10)
    hit, items = decontamination.leaked_words(), F.col("leaked_items")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
