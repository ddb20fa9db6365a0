"""SimHash fingerprints and groups against brute force."""

import random
import re

from xxhash import xxh64_intdigest

from tessera.llm import simhash

DOCS = "doc_id long, text string, fingerprint string, component string"


def fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2) if w else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(1, 150))) for _ in range(40)]
    for k in range(40):
        copy = (texts[k % 8] * 3).split()
        copy[rng.randrange(len(copy))] = "Changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[0], "Ünï CÖDE\x0bword", "one", "ONE two", "a b c d " * 5_000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame([*rows, rows[3], (None, texts[0], "", ""), (None, "alone here", "", "")], DOCS)).collect()
    prints = [fingerprint(t) for t in texts]
    root = grouped(prints)
    assert sorted((r.id, r.fingerprint % 2 ** 64, r.component) for r in got if r.id is not None) == sorted(
        [(i, prints[i], root[i]) for i in range(len(rows))] + [(3, prints[3], root[3])])
    assert sorted((r.component for r in got if r.id is None), key=str) == [0, None]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_crowded_chains_connect_what_all_pairs_do(spark):
    rng = random.Random(4)
    base, prints = rng.getrandbits(64), set()
    while len(prints) < 300:  # they differ in few places, so that chains are crowded
        prints.add(base ^ sum(1 << b for b in rng.sample(range(12), rng.randrange(7))) ^ rng.choice([0, 0b111 << 40]))
    prints = [*prints, *(rng.getrandbits(64) for _ in range(50))]
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"))
    root = grouped(prints)
    got = dict(simhash.components(found).collect())
    assert [got.get(i, i) for i in range(len(prints))] == root
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in found.collect())


def test_near_fingerprints_share_a_chain():
    rng = random.Random(1)
    for differ in (1, 2, 3):
        chains = simhash.chains(differ)
        for _ in range(3_000):
            apart = sum(1 << b for b in rng.sample(range(64), rng.randrange(differ + 1)))
            assert any(apart & chain == 0 for chain in chains)
