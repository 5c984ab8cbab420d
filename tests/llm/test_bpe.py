"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer as Library

from orderlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    return bpe.load_tokenizer(PATH)


def same(own, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    got = list(own.encode(text.encode()))
    assert got == want, repr(text[:80])
    assert own.decode(pa.array([got], pa.list_(pa.int32())))[0].as_py() == library.decode(want, skip_special_tokens=False)


def test_odd_texts(own, library):
    for text in (
        "", " ", "It's we'll THEY'RE x", "<|endoftext|>a<|startoftext|> b<|endoftext", "ΑΣ ΣΑΣ İstanbul ǅ ﬁ", "é ́x Å  a ",
        "12345 ٣٤ ½ ²", "a" * 5000, "ab" * 3000 + "!" * 900, "漢字かな 한국어 🙂🙃", "a\x00b\x1cc\x85d\xa0e​f", "%%%&&& '' 's 'S",
    ):
        same(own, library, text)


def test_random_texts(own, library):
    rng = random.Random(2)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    for _ in range(1500):
        pool = rng.choices(letters, k=6) + list("aethr' .\n")
        same(own, library, "".join(rng.choices(pool, k=rng.randrange(1, 60))))


def test_documents(documents, odd_rows, own, library):
    encoded = bpe.encode_documents(documents(odd_rows), own)
    rows = bpe.decode_documents(encoded, own).collect()
    want = sorted(((i, library.encode(t or "", add_special_tokens=False).ids) for i, t in odd_rows), key=str)
    assert sorted(((r.doc_id, r.ids) for r in rows), key=str) == want
    assert all(r.text == library.decode(r.ids, skip_special_tokens=False) for r in rows)
    assert bpe.decode_documents(bpe.encode_documents(documents(odd_rows[:1]).limit(0), own), own).collect() == []
