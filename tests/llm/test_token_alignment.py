"""Token alignment against brute force over whole texts."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_alignment

DOCS = "doc_id long, text string, n_a string, groups string"
TEXTS = ["The quick brown fox, it's 1234 jumping.", " leading and  double   spaces ", "line\n\n next\n  indented\t x\r\n", "日本語 text – ünïcode 🙂 é", "<|endoftext|> <s> </s> <0x41>",
         "a", " ", "\n", "\nword\nword\nNext line.\nAnother,\none",  "", None, "the the the the", "The quick brown fox " * 300, "zzzz" * 400, "x   y  z", "ﬁ ½ \u0000 é", "naïve café, déjà vu; don't!"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def brute_force(texts, tokenizers, byte_level):
    whole = Tokenizer.from_file(byte_level)
    whole.encode_special_tokens = True
    names_a, names_b = tokenizers.bytes_a.to_pylist(), tokenizers.bytes_b.to_pylist()
    rows, count = [], Counter()
    for text in texts:
        a = whole.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokenizers.b.encode(text or "")
        ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for ids, names in ((a, names_a), (b, names_b))]
        if not text or any(b"".join(names[i] for i in ids) != (" " + text).encode() for ids, names in ((a, names_a), (b, names_b))):
            rows.append((0, 0, "", []))
            continue
        groups, cuts = [], sorted(set(ends[0]) & set(ends[1]))
        for begin, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if begin < e <= end) for ids, own in zip((a, b), ends)))
        spans = [list(zip(ids, [0, *own], own)) for ids, own in zip((a, b), ends)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        count.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    top = Counter()
    for (_, j), n in count.items():
        top[j] = max(top[j], n)
    return [(a, b, len(g.split(";")) if g else 0, len(links), g, sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links)) for a, b, g, links in rows]


def test_alignment_equals_brute_force(spark, files, monkeypatch):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        tokenizers = token_alignment.Tokenizers(a.read(), b.read())
    assert tokenizers.cut_words
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], DOCS).repartition(3)
    expected = brute_force(TEXTS, tokenizers, files[0])
    assert sum(e[0] > 0 for e in expected) > 10
    for at_once in (1 << 23, 60):  # the counts of all pairs at once, then in blocks
        monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
        got = sorted(tuple(r) for r in token_alignment.align(docs, *files).collect())
        assert got == [(i, *e) for i, e in enumerate(expected)]


def test_no_and_repeated_rows(spark, files):
    assert token_alignment.align(spark.createDataFrame([], DOCS), *files).collect() == []
    got = token_alignment.align(spark.createDataFrame([(None, "a b", None, None)] * 2 + [(1, "a b", None, None), (1, None, None, None)], DOCS), *files).collect()
    assert sorted((str(r.id), r.n_links, r.count_sum) for r in got) == [("1", 0, 0), ("1", 2, 6), ("None", 2, 6), ("None", 2, 6)]


def test_galloping_finds_the_rank_of_every_end():
    rng = np.random.default_rng(1)
    for size in (1, 3, 1_000):
        ends = np.cumsum(rng.integers(1, 9, size))
        keys = np.sort(rng.integers(0, ends[-1] + 1, 500))
        rank = np.searchsorted(ends, keys)
        for start in (np.zeros(500, int), rank // 2, rank):
            assert (token_alignment.gallop(keys, ends, start) == rank).all()
