"""Token alignment against a comparison of all tokens' byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import alignment
from orderlens.llm.bpe import byte_symbols

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries():
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=FILES[1])


def tokens(text, libraries):
    """Each side's ``(id, start, end)``, or nothing where a side spells another text."""
    tokenizer, processor = libraries
    byte = {s: i for i, s in enumerate(byte_symbols())}
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, processor.id_to_piece(i)) for i in processor.encode(text))]
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
        return [], []
    out = []
    for side in (a, b):
        at, places = 0, []
        for i, t in side:
            places.append((i, at, at := at + len(t)))
        out.append(places)
    return out


def expected(rows, libraries):
    made, counts = [], Counter()
    for doc_id, text in rows:
        a, b = tokens(text or "", libraries)
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        counts.update(set(links))
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = []
        for lo, hi in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)))
        made.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted(((d, n, m, g, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(s.encode()).hexdigest() if s else "") for d, n, m, g, links, s in made), key=str)


@pytest.mark.parametrize("chunk", [3 * 2**20, 700])
def test_equals_comparison_of_all_ranges(documents, odd_rows, libraries, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    rows = [(i, t if t is None else t[:3000]) for i, t in odd_rows]
    rows += [(400, "<|endoftext|> </s><s>"), (401, "a ▁ b"), (402, " x  y \n z "), (403, "漢字 🙂é é ½ ﬁ"), (404, "a\n\tb\r\n  c"), (405, "un\x00b")]
    found = alignment.align_tokens(documents(rows), *FILES)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, libraries)


def test_words_encoded_alone_equal_whole_texts(libraries):
    """Made-up texts with much white space and rare characters."""
    rng = random.Random(4)
    pool = ["the", "tion", "'s", "É", "漢", "🙂", "12", "…", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "́", "​", ".", "<s>", "ﬁ"]
    texts = ["".join(rng.choice([" ", " ", "  ", ""]) + "".join(rng.choices(pool, k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 12))) for _ in range(4000)]
    a, b = (side.ids(texts).to_pylist() for side in alignment._sides(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()))
    assert a == [libraries[0].encode(f" {t}", add_special_tokens=False).ids for t in texts]
    assert b == libraries[1].encode(texts)


def test_empty_table(documents):
    assert alignment.align_tokens(documents([(1, "a")]).limit(0), *FILES).collect() == []
    assert [tuple(r)[1:] for r in alignment.align_tokens(documents([(1, None)]), *FILES).collect()] == [(0, 0, 0, 0, 0, 0, "")]
