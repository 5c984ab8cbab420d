"""The queries' digests and text forms, on a small table with odd rows."""

from __future__ import annotations

import hashlib

import pytest

from orderlens.llm import queries
from orderlens.sources.tables import fresh_dir
from test_decontamination import expected as leaks
from test_line_dedup import expected as shared_lines
from test_simhash import fingerprint, groups
from test_substring_dedup import expected as passages


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(documents, odd_rows, spark):
    """Rows with an id, each once, and a benchmark made from one of the texts."""
    rows = list({i: (i, t) for i, t in odd_rows if i is not None}.values())
    items = [(12, rows[35][1]), (3, rows[35][1].split("\n")[0]), (100, None)]
    path = fresh_dir(spark, "query-tables")
    documents(rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, items


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_line_and_passage_digests(spark, tables):
    path, rows, _ = tables
    assert found(queries.shared_lines(spark, path)) == sorted(((i, n, d, sha(t)) for i, n, d, t in shared_lines(rows, 10)), key=str)
    assert found(queries.repeated_passages(spark, path)) == sorted(((i, n, r, sha(t)) for i, n, r, t in passages(rows, 50)), key=str)


def test_fingerprints_are_hexadecimal(spark, tables):
    path, rows, _ = tables
    codes = {i: fingerprint(t) for i, t in rows}
    label = groups(sorted(codes.items()), 2)
    assert found(queries.near_copies(spark, path)) == sorted(((i, f"{c:016x}", label[i]) for i, c in codes.items()), key=str)


def test_leaked_items_are_listed_as_text(spark, tables):
    path, rows, items = tables
    want = [(i, n, len(hit), len(ids), sha(",".join(ids)), bool(hit)) for i, n, hit, ids in leaks(rows, items, 10)]
    assert found(queries.benchmark_leaks(spark, path)) == sorted(want, key=str) and any(r[3] == 2 for r in want)


def test_token_digests(spark, tables):
    path, rows, _ = tables
    by_id = {r.doc_id: r for r in queries.token_round_trip(spark, path).collect()}
    assert by_id.keys() == {i for i, _ in rows}
    assert tuple(by_id[60])[1:] == (0, sha(""), sha(""))
