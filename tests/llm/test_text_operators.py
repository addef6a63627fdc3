"""Operators that judge each text on its own, against plain versions. All texts are made up."""

import hashlib
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhub.llm import bpe, decontaminate, packing, quality, shards, url_rules

TEXTS = [None, "", " \n\t", "one", "Ab c. " * 40, "é中文 😀 x" * 30, "a\x00b 's 'says  two   three \n\n four",
         "word " * 3000, "x" * 5000, "The cat\r\nsat on\tthe mat."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "ledger", "found") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, kept string, found string")


def test_quality_measures_match_plain_counts(docs):
    for row in quality.with_ledger(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} \
            if len(words) < 500 else set(range(len(words)))
        seen, repeated = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        got = row.ledger
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit))


def test_quality_policies_and_ablation_agree_with_the_ledger(docs):
    ledger = quality.with_ledger(docs, carry=["doc_id"])
    rows = ledger.collect()
    for row in quality.ablation(ledger).collect():
        mask = quality.policy_mask(quality.POLICIES[row.policy])
        bit = quality.policy_mask((row.rule,))
        assert row.failed == sum(r.ledger.failures & bit > 0 for r in rows)
        assert row.only_this == sum(r.ledger.failures & mask == bit for r in rows)
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_bpe_equals_tiktoken_and_round_trips(docs):
    import base64
    path = bpe.default_ranks()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    exact = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.token_digests(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = exact.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoder = bpe.ByteBpe(bpe.read_ranks(path))
    parts = ["a", "é", " ", "  ", "\n", "\t", "中", "😀", "'s", "'", "1", "--", "the", "\x1c", "\xa0", "ʰ"]
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == exact.encode_ordinary(text), text


def test_plain_words_are_merged_without_a_split():
    encoder = bpe.ByteBpe(bpe.read_ranks(bpe.default_ranks()))
    whole = encoder._tokenizer
    texts = ["Plain words and été Überzug", " x ÿ", "don", ""]
    expected = [np.array(whole.encode(text).ids, "<u4").tobytes() for text in texts]
    encoder._tokenizer = SimpleNamespace(model=whole.model, encode_batch_fast=lambda parts, **_: [])
    assert encoder.encode(texts) == expected


def test_token_offsets_point_into_the_text(docs):
    for row in bpe.encode_documents(docs, bpe.default_ranks()).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        for byte, char in zip(row.byte_starts, row.char_starts):
            begun = data[:byte + 1].decode("utf-8", "ignore")
            assert char in (len(begun), len(begun) - 1)


def test_the_pipeline_keeps_offsets_and_decodes_what_it_encodes(spark, docs):
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.columns == ["doc_id", "token_ids", "byte_starts", "char_starts"]
    encoder = bpe.ByteBpe(bpe.read_ranks(bpe.default_ranks()))
    ids = np.frombuffer(encoder.encode(["two words"])[0], "<u4")
    assert bpe._checked(encoder, b"two words", ids).tolist() == ids.tolist()
    with pytest.raises(ValueError):
        bpe._checked(encoder, b"two wordz", ids)


def test_packing_keeps_every_token_once(docs):
    packed = packing.pack_documents(docs, bpe.default_ranks(), row_length=64).collect()
    encoder = bpe.ByteBpe(bpe.read_ranks(bpe.default_ranks()))
    pieces = {}
    for row in packed:
        tokens = np.frombuffer(row.token_ids, "<u2").reshape(row.rows, 64)
        positions = np.frombuffer(row.position_ids, "<u2").reshape(row.rows, 64)
        assert list(np.diff(row.cu_seqlens)) == list(row.lengths)
        for at, doc, start, size in zip(row.resets, row.doc_ids, row.doc_starts, row.lengths):
            r, c = divmod(at, 64)
            assert positions[r, c:c + size].tolist() == list(range(size)) and c + size <= 64
            pieces.setdefault(doc, []).append((start, tokens[r, c:c + size].tolist()))
    for doc, text in enumerate(TEXTS):
        want = np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist() + [encoder.size]
        copies = 2 if doc in (3, 4) else 1
        assert sorted(t for _, x in pieces[doc] for t in x) == sorted(want * copies)


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(1)
    lengths = [rng.randint(1, 40) for _ in range(300)]
    rows, free = packing.best_fit_rows(lengths, 16), []
    for size in sorted((n % 16 for n in lengths if n % 16), reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 16) - size)
    assert len(rows) == len(free) + sum(n // 16 for n in lengths)
    assert all(sum(p[2] for p in row) <= 16 for row in rows)


def test_benchmark_hits_match_a_plain_search(spark):
    rng = random.Random(2)
    words = ["a", "b", "c", "É", "9"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)] + [None, ""]
    items = [(k, ", ".join(rng.choices(words, k=n))) for k, n in enumerate([12, 10, 4, 3, 0, 11])] + [(7, None)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for row in decontaminate.with_benchmark_hits(docs, bench).collect():
        own, hit, found = split(row.text), set(), set()
        for item, text in items:
            parts = split(text)
            width = min(10, len(parts))
            for i in range(len(parts) - width + 1 if parts else 0):
                for j in range(len(own) - width + 1):
                    if own[j:j + width] == parts[i:i + width]:
                        hit |= set(range(j, j + width))
                        found.add(str(item))
        assert {i for a, b in row.found.runs for i in range(a, b)} == hit
        assert row.found["items"] == sorted(found) and row.found.n_words == len(own)
    clean = decontaminate.without_benchmark_documents(docs, bench)
    assert clean.columns == docs.columns and clean.where("text is null").count() == 1
    assert decontaminate.without_benchmark_passages(docs, bench).count() == docs.count()
    assert decontaminate.cut_words("Aa, bb cc-dd ee", [[1, 3]]) == "Aa, -dd ee"


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    df = spark.range(3000).select((F.col("id") % 2000).alias("k")).withColumn("shard", shards.shard_of(F.col("k"), 7))
    df = df.withColumn("grown", shards.shard_of(F.col("k"), 8))
    rows = shards.with_slots(df).collect()
    assert len(rows) == 3000 and all(r.grown in (r.shard, 7) for r in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 650


def test_url_rules_match_a_plain_version(spark):
    urls = [None, "", "no scheme", "http://net/", "http://a.NET", "https://x.example.net/en/1?q#f", "http://example.com/de/",
            "http://notexample.com/de/", "http://b.org/fr/x", "http://b.org/FR/x", "http://www.casino-win.example.org/en/",
            "ftp://casino-win.org/a://net/", "http://example.com?x=/de/", "http://b.org/fr/x"]
    rules = url_rules.HOST_RULES + url_rules.PATTERN_RULES
    got = {r.url: r for r in url_rules.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert len(got) == len(set(urls))
    for url, row in got.items():
        m = re.search(r"^.*?://([^/?#]*)([^?#]*)", url or "", re.S)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = []
        for rule in url_rules.HOST_RULES:
            name, _, rest = rule.pattern.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
                fits.append(rule)
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        spam = any(p.pattern in (url or "").lower() for p in url_rules.PATTERN_RULES)
        assert (row.host, row.path, row.rule) == (host, path, best and best.pattern)
        assert row.verdict == (best.verdict if best else "block" if spam else "allow")


def test_url_rules_without_a_whole_token_see_every_url(spark):
    urls = spark.createDataFrame([("http://a.org/xspamx",), ("http://a.org/",), ("//",), (None,)], "url string")
    rules = (url_rules.UrlRule("*spam*", "block", anywhere=True), url_rules.UrlRule("/", "block", anywhere=True))
    got = {r.url: r.pattern for r in url_rules.judge_urls(urls, rules).collect()}
    assert got == {"http://a.org/xspamx": "*spam*", "http://a.org/": "/", "//": "/", None: None}
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0


def test_whole_tables_with_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    for job in (quality.quality_ledger_job, bpe.token_digests_job, shards.document_shards_job,
                decontaminate.benchmark_hits_job):
        assert job(spark, root).count() == n
