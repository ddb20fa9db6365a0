"""Collocations against brute force, and what summaries of phrases promise."""

import random
import re
from collections import Counter

import numpy as np

from tessera.llm import collocations

DOCS = "text string, lang string, n long, phrase string"


def brute_force(rows, threshold, top):
    counts, words = {}, Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            own.update(tuple(w[k:k + n]) for n in range(1, 5) for k in range(len(w) - n + 1))
    out = []
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= threshold}
        found = []
        for p, a in known.items():
            score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in known.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1))]
            if all(100 * b < 80 * a for b in around):
                found.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["red", "Red", "wine", "glass", "of", "the", "ünï", "日本", "a b", "x", "-", "y\x0b"]
    texts = [" ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", "\t", "\n"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    texts += ["one two three four five " * 40, "no no no no no no no no no no no no", None, "", " \t\n", "..,!", *["the very common pair"] * 30]
    rows = [(t, rng.choice(["en", "fr", None, "", "und"]), 1, "clash") for t in texts] + [("one two three four five " * 40, "en", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for threshold, top in ((6, 2000), (2, 25)):
        got = [tuple(r) for r in collocations.collocations(docs, threshold, top).collect()]
        assert sorted(got) == sorted(brute_force(rows, threshold, top))


def test_no_documents_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None, None, None)], DOCS)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 9_000_000_000_000_000, 9_000_000_000_000_007, 9_100_000_000_000_001
    counted = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, length int, n long")
    assert [r.score for r in collocations._scored(counted).collect()] == [2_000_000 * a // (left + right)]


def test_summaries_keep_every_frequent_phrase_in_little_room():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 1 << 47, 60_000).astype(np.uint64) << np.uint64(17)
    occurrences = np.concatenate([np.repeat(names[:50], 30), np.repeat(names[50:100], 400), rng.choice(names[100:], 200_000)])
    rng.shuffle(occurrences)
    summary = collocations.Summary(30, capacity=2_000)
    for part in np.array_split(occurrences, 40):
        keys, counts = np.unique(part, return_counts=True)
        summary.merge(keys | counts.astype(np.uint64))
    assert set(names[:100]) <= set(summary.survivors())
    assert 0 < summary.lost < 30 and len(summary.survivors()) < 1_000
