"""Margins of the mix, and limits of the shards."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import mixing
from orderlens.llm.sharding import assign_shards, write_shards
from orderlens.sources.tables import fresh_dir


def corpus(spark):
    text = {"legal": "some licence text here", "general": "just words of any kind"}
    rows = [(i, text["legal" if i % 7 == 0 else "general"], ("en", "de", "fr")[i % 3 if i % 5 else 0], f"s{i % 4 if i % 3 else 0}") for i in range(2000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")


def test_weights_meet_all_targets(spark):
    docs = corpus(spark)
    cells = mixing.with_cells(docs).groupBy(*mixing.MARGINS).agg({"n_words": "sum"}).withColumnRenamed("sum(n_words)", "words")
    wanted = {"source": {"s0": 1.0, "s1": 1.0, "s2": 1.0, "s3": 1.0}, "lang": {"en": 5.0, "de": 3.0, "fr": 2.0}, "topic": {"general": 0.5, "legal": 0.5}}
    targets = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in wanted.items()}
    rows = mixing.fit(cells, targets).collect()
    total = sum(r.weight for r in rows)
    for margin, values in wanted.items():
        got = defaultdict(float)
        for r in rows:
            got[r[margin]] += r.weight / total
        assert got == pytest.approx({v: w / sum(values.values()) for v, w in values.items()}, abs=1e-3)


def linked_corpus(spark, rows):
    """One source whose languages and topics go together."""
    text = {"legal": "some licence text here", "general": "just words of any"}
    listed = [(lang, topic) for lang, topic, n in rows for _ in range(n)]
    return spark.createDataFrame([(i, text[topic], lang, "only") for i, (lang, topic) in enumerate(listed)], "doc_id bigint, text string, lang string, source string")


def fitted(spark, docs, wanted):
    cells = mixing.with_cells(docs).groupBy(*mixing.MARGINS).agg({"n_words": "sum"}).withColumnRenamed("sum(n_words)", "words")
    return mixing.fit(cells, {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in wanted.items()}).collect()


def test_linked_languages_and_topics_meet_all_targets(spark):
    docs = linked_corpus(spark, [("en", "general", 900), ("en", "legal", 3), ("de", "general", 4), ("de", "legal", 600)])
    wanted = {"source": {"only": 1.0}, "lang": {"en": 0.9, "de": 0.1}, "topic": {"general": 0.3, "legal": 0.7}}
    rows = fitted(spark, docs, wanted)
    total = sum(r.weight for r in rows)
    for margin, values in wanted.items():
        for value, share in values.items():
            assert sum(r.weight for r in rows if r[margin] == value) / total == pytest.approx(share, abs=1e-3)
    assert max(r.missed_by for r in rows) <= mixing.TOLERANCE


def test_impossible_targets_are_reported(spark):
    """All German texts are legal ones, so half of the words can't be German while a tenth is legal."""
    docs = linked_corpus(spark, [("en", "general", 90), ("de", "legal", 60)])
    rows = fitted(spark, docs, {"source": {"only": 1.0}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"general": 0.9, "legal": 0.1}})
    assert min(r.missed_by for r in rows) == pytest.approx(0.4, abs=0.01)


def test_draw_follows_probabilities(spark):
    rows = mixing.mix(corpus(spark), keep=0.6).collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    spread = sum(r.probability * (1 - r.probability) for r in rows) ** 0.5
    assert abs(sum(r.drawn for r in rows) - sum(r.probability for r in rows)) < 5 * spread
    assert 0.5 < sum(r.probability * r.n_words for r in rows) / sum(r.n_words for r in rows) <= 0.6 + 1e-6


def test_drawn_words_meet_targets_of_rare_cells(spark):
    """Legal texts have a seventh of the documents and shall have half the words."""
    docs = corpus(spark)
    wanted = {"source": {"s0": 1.0, "s1": 1.0, "s2": 1.0, "s3": 1.0}, "lang": {"en": 5.0, "de": 3.0, "fr": 2.0}, "topic": {"general": 0.5, "legal": 0.5}}
    targets = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in wanted.items()}
    rows = mixing.mix(docs, targets=targets).collect()
    total = sum(r.draws * r.n_words for r in rows)
    assert total == pytest.approx(0.8 * sum(r.n_words for r in rows), rel=0.05)
    assert all(r.drawn == (r.draws > 0) for r in rows)
    for margin, values in wanted.items():
        got = defaultdict(float)
        for r in rows:
            got[r[margin]] += r.draws * r.n_words / total
        assert got == pytest.approx({v: w / sum(values.values()) for v, w in values.items()}, abs=0.03)


def test_mix_of_odd_rows(documents, odd_rows):
    rows = mixing.mix(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.probability == 0.8 for r in rows if r.n_words == 0)
    assert mixing.mix(documents(odd_rows).limit(0)).collect() == []


@pytest.mark.parametrize("max_bytes", [10**9, 5000, 200])
def test_shards_fit_and_only_oversized_buckets_split(documents, odd_rows, max_bytes):
    rows = odd_rows + [(500, "again and again")] * 300
    found = assign_shards(documents(rows), max_bytes).collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in found) == sorted((str(i), len((t or "").encode())) for i, t in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r.n_bytes)
    assert all(sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in shards.values())
    for shard in shards:
        assert not any(other != shard and other.startswith(shard) for other in shards)
        if shard:
            assert sum(sum(s) for other, s in shards.items() if other.startswith(shard[:-1])) > max_bytes
    assert (len(shards) == 1) == (max_bytes == 10**9)


def test_written_shards_hold_all_texts(documents, odd_rows, spark):
    docs, path = documents(odd_rows), f"{fresh_dir(spark, 'shards-test')}/shards"
    written = write_shards(docs, path, 5000)
    assert written.columns == [*docs.columns, "n_bytes", "shard"]
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    sizes = defaultdict(list)
    for r in back.withColumn("folder", F.regexp_extract(F.input_file_name(), "shard=([01]+)/", 1)).select("text", "folder").collect():
        sizes[r.folder].append(len((r.text or "").encode()))
    assert len(sizes) > 1 and all(sum(s) <= 5000 or len(s) == 1 for s in sizes.values())
    whole = write_shards(docs, f"{fresh_dir(spark, 'shards-test')}/shards", 10**9)
    assert {r.shard for r in whole.collect()} == {"all"}


def test_no_rows_no_shards(documents, spark):
    assert write_shards(documents([(1, "a")]).limit(0), f"{fresh_dir(spark, 'shards-test')}/shards").collect() == []
    assert assign_shards(documents([(1, "a")]).limit(0)).collect() == []
