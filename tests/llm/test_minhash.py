"""Near copies by min-max hashing against all pairs of sets. All texts are made up."""

import random
from itertools import combinations

import numpy as np

from tallyhub.llm import minhash


def plain_groups(texts):
    """The smallest key of each key's group, from all pairs of full sets."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {key: key for key in texts}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {key: (len(sets[key]), top(key)) for key in texts}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(rng.choice([3, 5, 40, 200]))]
        for _ in range(rng.choice([1, 2, 9, 40])):
            own = list(words)
            for _ in range(rng.randrange(1 + len(words) // 15)):  # some copies stay alike, others don't
                own[rng.randrange(len(own))] = f"x{rng.randrange(1000)}"
            texts[rng.randrange(10**6)] = rng.choice([str, str.upper])(" ".join(own))
    # Each of these resembles only its neighbours, and all begin with the same words.
    chain = [f"c{k}" for k in range(150)]
    for k in range(12):
        texts[2 * 10**6 - k] = " ".join(chain[:60] + chain[60 + 4 * k:104 + 4 * k])
    texts |= {5: None, 6: "", 7: " \n", 8: "one", 9: "One", 10: "one two three four", 11: "a " * 30_000}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, name string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs).collect()}
    assert found == plain_groups(texts)
    assert minhash.near_copies(docs.limit(0)).count() == 0


def test_repeated_keys_and_texts(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (4, "other words of the same key"), (2, "A b c d e f"), (9, "alone here")]
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(2, 3, 2), (4, 3, 2), (4, 3, 2), (4, 3, 4), (9, 1, 9)]


def test_variants_that_are_not_alike_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(5)
    texts = {}
    for key in range(200):  # any two share about 0.6 of their shingles and most of them a band
        words = [f"w{k}" for k in range(150)]
        for place in rng.sample(range(5, 145, 5), 5):
            words[place] = f"own{key}x{place}"
        texts[key] = " ".join(words)
    texts[200] = texts[7].replace("w149", "end")  # linked to one of them only
    compared = []
    confirmed = minhash._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs).collect()}
    assert found == plain_groups(texts)
    assert sum(compared) < 25 * len(texts), compared


def test_bands_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(2)
    found = []
    for _ in range(200):
        hashes = rng.integers(0, 1 << 63, 900).astype(np.uint64)
        found.append((minhash.band_hashes(hashes[:800]) == minhash.band_hashes(hashes[100:])).mean())
    assert abs(np.mean(found) - (700 / 900) ** 6) < 0.02
