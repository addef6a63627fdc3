"""Runs of repeated words against a plain search. All texts are made up."""

import random

import numpy as np

from tallyhub.llm.periodic_runs import Grammar, find_runs, periodic_runs, run_digests


def plain_runs(words, least=6, rounds=4):
    found = {}
    for period in range(1, len(words) // rounds + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                length = k - start + period
                if length >= max(least, rounds * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 9))]
        words += (part * rng.randint(1, 7))[:rng.randint(1, 60)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 8))]
        for words, runs in zip(texts, find_runs([np.array(t, np.int64) for t in texts])):
            assert list(map(tuple, runs.tolist())) == plain_runs(words)


def test_equal_words_of_neighbouring_texts_are_no_candidates():
    # A grid over the third text goes on into the fourth, which has no runs; the search must end all the same.
    texts = [[], [], [int(c) for c in "10107081010107081010107081010107081010107081010107"],
             [int(c) for c in "01072001101072001101"]]
    for words, runs in zip(texts, find_runs([np.array(t, np.int64) for t in texts])):
        assert list(map(tuple, runs.tolist())) == plain_runs(words)


def test_grammar_tells_how_far_two_places_agree():
    rng = np.random.default_rng(3)
    words = np.concatenate([np.tile(rng.integers(0, 3, 40), 6), rng.integers(0, 3, 300), [9]])
    a = rng.integers(0, len(words) - 1, 400)
    b = rng.integers(0, len(words) - 1, 400)
    a, b = a[a != b], b[a != b]
    expected = [next(k for k in range(len(words)) if max(x, y) + k == len(words) or words[x + k] != words[y + k])
                for x, y in zip(a.tolist(), b.tolist())]
    assert Grammar(words).common(a, b).tolist() == expected


def test_rows_of_every_kind(spark):
    rows = [(1, "a b a b a b a b c", "x"), (2, None, "x"), (3, "", None), (3, " \n", "y"), (4, "é\té é  é é é", "z"),
            (5, "a a a a a", "x"), (None, "w " * 50_000, "x"), (1, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, r.runs, r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [[0, 8, 2]], "a b c"), (2, [], ""), (3, [], ""), (3, [], ""), (4, [[0, 6, 1]], "é"),
        (5, [], "a a a a a"), (None, [[0, 50_000, 1]], "w"), (1, [], "one two")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_run_that_goes_round_most_often(spark):
    docs = spark.createDataFrame(
        [(1, "a b a b a b a b c d c d c d c d e e e e e e e"), (2, "a b a b a b a b c d c d c d c d"), (3, "no")],
        "doc_id long, text string")
    found = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(found[1])[1:6] == (3, 16, 7, 1, 7000)
    assert tuple(found[2])[1:6] == (2, 0, 8, 2, 4000)
    assert tuple(found[3])[1:6] == (0, None, None, None, None)
