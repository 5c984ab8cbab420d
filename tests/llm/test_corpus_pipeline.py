"""The stages one after the other, on odd rows and on an empty table."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, line_dedup, mix_sources, near_dedup, run
from orderlens.llm.mixing import mix


def test_stages_keep_columns_and_decide(documents, odd_rows, spark):
    rows = odd_rows + [(600 + i, f"one two three four five six seven eight nine ten {'abcdefghij'[i % 10]}") for i in range(30)]
    docs = first = documents(rows)
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == first.columns, name
        docs = spark.createDataFrame(kept.collect(), first.schema)
    ids = [r.doc_id for r in docs.collect()]
    assert ids and set(ids) <= {i for i, _ in rows}
    last = STAGES[-1][1](spark, docs, "").collect()
    assert sorted(map(str, (r.doc_id for r in last))) == sorted(map(str, ids))
    assert all(r.n_tokens == len(r.ids) for r in last)


def test_text_with_many_copies_stays_once(documents, spark):
    words = "amber brook cedar delta ember fjord grove heath inlet knoll larch marsh"
    texts = ["\n".join(f"{w} {words[k:]} {k}{i}" for i, w in enumerate(words.split())) for k in (0, 30)]
    docs = documents([(100 * k + i, text) for k, text in enumerate(texts) for i in range(12)])
    left = near_dedup(spark, line_dedup(spark, docs, ""), "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in left if r.text) == [(100 * k, text, len(text)) for k, text in enumerate(texts)]


def test_documents_enter_the_mix_as_often_as_drawn(documents, spark):
    docs = documents([(i, "words under a licence" if i % 40 == 0 else "words of any other kind " * 9) for i in range(400)])
    draws = {r.doc_id: r.draws for r in mix(docs).collect()}
    assert max(draws.values()) > 1 and min(draws.values()) == 0
    assert Counter(r.doc_id for r in mix_sources(spark, docs, "").collect()) == Counter(draws)


def test_run_on_empty_table(documents, tmp_path, spark):
    documents([(1, "a")]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
