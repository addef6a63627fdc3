"""Operators that compare documents with each other, against plain versions. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhub.llm import licenses, lm_score, repeats, simhash
from tallyhub.llm.components import connected_components


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(80)]
    texts += [t[5:] for t in texts[:15]] + texts[3:20] + [texts[1] + " " + texts[2], None, "", "  ", "ab" * 400]
    rows = [(k * 3 + 1, t, "x") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, rest string")


def test_repeated_passages_match_a_plain_search(docs):
    first = {}
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for key in sorted(rows):
        for at in range(len(rows[key]) - 49):
            first.setdefault(rows[key][at:at + 50], key)
    for row in repeats.repeated_passages(docs).collect():
        data = rows[row.doc_id]
        gone = {k for at in range(len(data) - 49) if first[data[at:at + 50]] < row.doc_id
                for k in range(at, at + 50)}
        assert {k for a, b in row.runs for k in range(a, b)} == gone
        assert bytes(row.kept or b"") == bytes(c for k, c in enumerate(data) if k not in gone)
    cut = repeats.without_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_cut_passages_leave_no_parts_of_characters(spark):
    # Made-up texts. The last bytes of é and © are equal, and so are the first ones of é, è and ê.
    passage = "x" * 60
    docs = spark.createDataFrame(
        [(1, f"aé{passage}é1"), (2, f"bã{passage}è2"), (3, f"c©{passage}ê3")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeats.without_repeated_passages(docs).collect()}
    assert found == {1: f"aé{passage}é1", 2: "bã2", 3: "c3"}


def test_text_around_a_common_phrase_is_dealt_to_many_tasks():
    # Made-up texts: one phrase amid random letters, and each hundredth text is a copy of the one before.
    rng = random.Random(3)
    texts = [b"%s common phrase of all %s" % (rng.randbytes(20).hex().encode(), rng.randbytes(20).hex().encode())
             for _ in range(12000)]
    texts[100::100] = texts[99:-1:100]
    docs = pa.table({"block": pa.array([0] * len(texts), pa.int32()), "key": list(range(len(texts))), "data": texts})
    told = repeats._answer_anchors(repeats._ask_anchors(docs, 50, 1), 50)
    sent = repeats._send_pieces(docs, told, 50, 40)
    sizes = [len(row) for row in sent.column("text").to_pylist()]
    assert len(sizes) == 40 and max(sizes) < 2 * sum(sizes) / 40
    parts = [repeats._answer_pieces(sent.slice(k, 1), 50) for k in range(len(sent))]
    answers = pa.concat_tables([told, *parts], promote_options="default")
    kept = repeats._cut(docs, answers, 50, False).column("kept").to_pylist()
    assert kept == [b"" if k and k % 100 == 0 else text for k, text in enumerate(texts)]


def test_suffix_rows_part_where_prefixes_do():
    text = np.frombuffer(b"abracadabra abracadabra, cadabra" * 3 + b"x", np.uint8)
    order = repeats._suffix_order(text, 9)
    turned = [bytes(np.roll(text, -k))[:9] for k in order]
    assert turned == sorted(turned)
    parted = repeats.common_prefix_rows(text, order, 9)
    assert parted.tolist() == [True, *(a != b for a, b in zip(turned, turned[1:]))]


def test_near_duplicates_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    bits = np.array([r.bits for r in rows])
    label = {k: k for k in range(len(rows))}
    for _ in rows:
        before = dict(label)
        for i in range(len(rows)):
            near = np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2).tolist()
            label[i] = min((label[j] for j in near), key=lambda k: rows[k].doc_id)
        if label == before:
            break
    assert all(rows[label[k]].doc_id == r.component_id for k, r in enumerate(rows))
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in rows})


def test_chains_connect_without_all_pairs():
    group = np.array([0, 1, 2, 4, 8, 1 << 40, (1 << 40) + 1], np.int64)
    a, b = simhash.chains(group, group, 2)
    assert len(a) == len(group) - 1  # all are connected: 0 and 2^40 differ in one bit


def test_connected_components_of_long_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_interpolation(docs, order):
    rows = {r.doc_id: r.text for r in docs.collect()}
    texts = {k: ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", t or ""), "</s>"] for k, t in rows.items()}
    trains = {k for k in rows if k % 2}
    counts = Counter(tuple(t[i - n + 1:i + 1]) for k, t in texts.items() if k in trains
                     for n in range(1, order + 1) for i in range(n - 1, len(t)))
    single = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    tokens, types = sum(single.values()), len(single)

    def chance(words, i, n):
        own = (counts[(words[i],)] + 1) / (tokens + types + 1)
        for m in range(2, n + 1):
            if i - m + 1 >= 0:
                own = (counts[tuple(words[i - m + 1:i + 1])] + 5 * own) / (counts[tuple(words[i - m + 1:i])] + 5)
        return own

    scored = lm_score.score_documents(docs, F.col("doc_id") % 2 == 1, order=order, prior=5.0).collect()
    assert len(scored) == len(rows)
    for row in scored:
        words = texts[row.doc_id]
        assert row.train_tokens == tokens and row.n_tokens == len(words) - 1
        for value, n in ((row.base_score, 1), (row.score, order)):
            want = sum(math.log10(chance(words, i, n)) for i in range(1, len(words)))
            assert value == pytest.approx(want, abs=1e-6)


def test_words_are_judged_by_the_two_before_them(spark):
    texts = ["red dog barks", "old dog sleeps"] * 50 + ["red dog barks", "red dog sleeps"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_score.score_documents(docs, F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 0.01


def test_licenses_come_from_the_file_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "some text"),
             ("a/b/c/COPYING", "intro\nLicensed under the Apache License, Version 2.0.\n"), ("a/b/c/d/y", None),
             ("a/b/c/z", "Licensed under CC BY-NC 4.0."), ("other/x", ""), (None, "All rights reserved."), (None, "x"),
             ("top", "license to walk the dog and many other words")]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = Counter((r.path, r.license, r.license_from) for r in rows)
    assert found == Counter([
        ("a/LICENSE", "MIT", "file"), ("a/b/x.txt", "MIT", "a"), ("a/b/c/COPYING", "Apache-2.0", "file"),
        ("a/b/c/d/y", "Apache-2.0", "a/b/c"), ("a/b/c/z", "CC-BY-NC-4.0", "file"), ("other/x", None, None),
        (None, "proprietary", "file"), (None, None, None), ("top", None, None)])


def test_common_words_beside_a_statement_weigh_little(spark):
    # Made-up files: "in" is in nearly all of them, "zebra" in one.
    files = [("a/1", "Released under the MIT License in"), ("a/2", "Released under the MIT License zebra"),
             *((f"b/{k}", f"in the house {k}") for k in range(2000))]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).where(
        "path like 'a/%'").collect()
    found = {r.path: r.similarity for r in rows}
    idf = {w: math.log(2003 / (n + 1)) + 1 for w, n in
           {"released": 2, "under": 2, "the": 2002, "mit": 2, "license": 2, "in": 2001}.items()}
    known = sum(w * w for t, w in idf.items() if t != "in")
    assert found["a/1"] == pytest.approx(math.sqrt(known / (known + idf["in"] ** 2)))
    assert found["a/1"] > 0.99 > found["a/2"]


def test_licence_texts_headers_and_titles_are_found(spark):
    # Made-up files around real licence texts.
    texts = {name: licenses.standard_templates()[name][-1] for name in (
        "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
        "MPL-2.0")}
    commented = "/*\n" + "".join(f" * {line}\n" for line in texts["BSD-3-Clause"].split("\n")) + " */\n"
    code = "".join(f"int walk_{k}(dog d{k}) {{ return bark(d{k}, {k}); }}\n" for k in range(300))
    cases = [
        *((f"{name}/LICENSE", text.replace("<year>", "2020"), name) for name, text in texts.items()),
        ("MIT/x", "nothing", "MIT"), ("BSD-3-Clause/NOTICE", "All rights reserved.", "proprietary"),
        ("BSD-3-Clause/x", "nothing", "BSD-3-Clause"), ("c/bsd.c", commented + code, "BSD-3-Clause"),
        ("c/mit.py", f"# Dogs.\n#\n# {licenses.NOTICES['MIT']}\n\n{code}", "MIT"),
        ("c/title", "MIT License", "MIT"), ("c/gpl", "GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        ("c/says", "A walk in the park. This project is licensed\nunder the MIT License. Dogs bark.", "MIT"),
        ("c/tag", "// SPDX-License-Identifier: MIT OR  Apache-2.0 */\n" + code, "MIT OR Apache-2.0"),
        ("c/other", "This project is licensed under the Dog License.", None),
        ("c/cc", "Creative Commons Attribution-NonCommercial 4.0 International Public License", "CC-BY-NC-4.0"),
        *((f"d/{k}", f"the dogs of this house and walk {k} is in the park", None) for k in range(300))]
    rows = licenses.scan_licenses(spark.createDataFrame([c[:2] for c in cases], "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {path: name for path, _, name in cases}


def test_arcs_loaded_text_by_text_score_alike():
    texts = [b"a b a c", b"", b"c a b a b", b"d d d a b"]
    seq = lm_score.Sequences(texts, 3, 64)
    counts = seq.counts(np.array([True, True, True, False]))
    automaton = lm_score.BackoffAutomaton(seq, counts, 12, 4, 5.0)
    spans = [(s, s + n, int(seq.grams[0][s])) for s, n in zip(seq.starts.tolist(), seq.lengths)]
    automaton.load(0, len(seq.words))
    whole = [automaton.score(a + 1, b, state) for a, b, state in spans]
    for (a, b, state), expected in zip(spans, whole):
        automaton.load(a, b)
        assert automaton.score(a + 1, b, state) == expected


def test_keys_and_counts_survive_their_transport():
    rng = np.random.default_rng(4)
    for bits in (43, 64):
        keys = np.unique(rng.integers(0, 1 << 64, 500, np.uint64) >> np.uint64(64 - bits) << np.uint64(64 - bits))
        for part in (keys, keys[:1], keys[:0]):
            assert (lm_score._read_keys(lm_score._sent_keys(part, bits), bits) == part).all()
    counts = np.array([0, 1, 254, 255, 256, 10**12])
    table = pa.Table.from_pylist([lm_score._sent_counts(counts), lm_score._sent_counts(counts[:0])])
    assert [c.tolist() for c in lm_score._read_counts(table)] == [counts.tolist(), []]


def test_no_documents_have_no_scores(docs):
    assert lm_score.score_documents(docs.limit(0), F.lit(True)).count() == 0
