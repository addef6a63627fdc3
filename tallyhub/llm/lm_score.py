"""Scores documents by a smoothed n-gram model learned from the same corpus.

The model is a weighted backoff automaton. Its states are the word sequences
(n-grams) seen in training; an arc reads a word that followed the state's
sequence and carries the word's log-probability; where no arc fits, a failure
arc leads to the state of the sequence without its first word and carries the
weight of that step back. A text is scored in one pass from left to right.

Probabilities are interpolated with a Dirichlet prior: a sequence seen *c* times
that was followed by a word *k* times gives it (k + m * p) / (c + m), where p is
the word's probability after the shorter sequence and m the prior's weight.
Single words have add-one estimates with one share for all unknown words. Counts
of sequences are all that this needs, and they cover the whole training part.
"""

from __future__ import annotations

from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhub.llm.blocks import block_count, block_of, column_bytes, slice_bounds
from tallyhub.llm.words import utf8, words_of
from tallyhub.sources.tables import table_path

ORDER = 3
PRIOR = 400.0
#: Text per block. Its n-grams of all lengths take many times that room.
_BLOCK_BYTES = 4_000_000
#: Tokens whose arcs are held at a time, give or take one text.
_ARC_TOKENS = 200_000
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Neither is a word, as words hold no blanks.
_BEGIN, _END = b" begin", b" end"


class Sequences:
    """All n-grams of a block's texts, numbered by their sorted hashes.

    ``grams[m]`` has the number of the (m + 1)-gram that ends at each token, or
    -1 where a text has not so many tokens yet. Hashes have their ``bits`` bits at
    the top of 64; the last of them is set for single words only.
    """

    def __init__(self, texts: list[bytes], order: int, bits: int):
        vocabulary = {_BEGIN: 0, _END: 1}
        parts, lengths = [], []
        for data in texts:
            words = [_BEGIN, *words_of(data, lower=True), _END]
            parts.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64))
            lengths.append(len(words))
        self.lengths = lengths
        self.words = np.concatenate(parts)
        hashes = np.fromiter(map(xxh64_intdigest, vocabulary, repeat(0)), np.uint64, len(vocabulary))
        single = hashes[self.words]
        rest = np.uint64(64 - bits)
        mark = np.uint64(1) << rest
        self.begin = (hashes[0] >> rest << rest) | mark
        self.starts = np.cumsum(lengths) - lengths
        place = np.arange(len(self.words)) - np.repeat(self.starts, lengths)
        levels, valid, last = [single], [place >= 0], single
        for m in range(1, order):
            longer = np.roll(last, 1) * _MIX + single
            longer ^= longer >> np.uint64(32)
            longer *= _MIX2
            last = longer ^ (longer >> np.uint64(29))
            levels.append(last)
            valid.append(place >= m)
        kept = [level[ok] >> rest << rest for level, ok in zip(levels, valid)]
        kept = [kept[0] | mark, *(level & ~mark for level in kept[1:])]
        self.keys, numbers = np.unique(np.concatenate(kept), return_inverse=True)
        self.grams = []
        for ok, own in zip(valid, np.split(numbers, np.cumsum([len(k) for k in kept])[:-1])):
            gram = np.full(len(self.words), -1)
            gram[ok] = own
            self.grams.append(gram)

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts marked true."""
        marked = np.repeat(texts, self.lengths)
        found = np.concatenate([g[marked & (g >= 0)] for g in self.grams])
        return np.bincount(found, minlength=len(self.keys))


class BackoffAutomaton:
    """The part of the model that a block's texts can reach."""

    def __init__(self, seq: Sequences, counts: np.ndarray, tokens: int, types: int, prior: float):
        root = len(seq.keys)
        self._seq, self._counts = seq, counts
        chance = (counts + 1.0) / (tokens + types + 1)
        fail, target = np.full(root + 1, root), np.arange(root + 1)
        for m, gram in enumerate(seq.grams):
            numbers, at = np.unique(gram, return_index=True)
            numbers, at = numbers[numbers >= 0], at[numbers >= 0]
            if m:
                context = seq.grams[m - 1][at - 1]
                shorter = seq.grams[m - 1][at]
                chance[numbers] = (counts[numbers] + prior * chance[shorter]) / (counts[context] + prior)
                fail[numbers] = shorter
                if m == len(seq.grams) - 1:
                    target[numbers] = shorter
        if len(seq.grams) == 1:
            target[:] = root
        self._arcs: list[list[int]] = []
        # Plain arrays take a quarter of the room of lists of number objects.
        self._fail, self._target = array("q", fail.tobytes()), array("q", target.tobytes())
        self._weight = array("d", np.log10(chance).tobytes())
        self._back = array("d", np.append(np.log10(prior / (counts + prior)), 0.0).tobytes())
        self._unknown = -float(np.log10(tokens + types + 1))

    def load(self, begin: int, end: int) -> None:
        """Holds the arcs that whole texts from token ``begin`` to ``end`` can take, and no others.

        From a state of *m* words, a token's arc leads to the sequence of *m* + 1 words that ends there.
        """
        self._begin = begin
        self._arcs = [np.where((gram >= 0) & (self._counts[gram] > 0), gram, -1).tolist()
                      for gram in (g[begin:end] for g in self._seq.grams)]

    def score(self, begin: int, end: int, state: int) -> float:
        """Log10 probability of the tokens from ``begin`` to ``end``, read from the state of the token before."""
        arcs, fail, back, weight, target = self._arcs, self._fail, self._back, self._weight, self._target
        longest = len(arcs) - 1
        words = min(1, longest)
        total = 0.0
        for token in range(begin - self._begin, end - self._begin):
            arc = arcs[words][token]
            while arc < 0 and words:
                total += back[state]
                state = fail[state]
                words -= 1
                arc = arcs[words][token]
            if arc < 0:
                total += self._unknown
            else:
                total += weight[arc]
                state = target[arc]
                if words < longest:
                    words += 1
        return total


def _sent_keys(keys: np.ndarray, bits: int) -> bytes:
    """Sorted keys as differences, all lowest bytes first, so that the mostly empty high ones compress."""
    steps = np.diff(keys >> np.uint64(64 - bits), prepend=np.uint64(0)).astype("<u8")
    width = -(-int(steps.max(initial=0)).bit_length() // 8)
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _read_keys(data: bytes, bits: int) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1) if width else np.zeros((0, 0), np.uint8)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64) << np.uint64(64 - bits)


def _sent_counts(counts: np.ndarray) -> dict[str, bytes]:
    """One byte for each count; those of 255 and more follow in full in ``large``."""
    return {"counts": np.minimum(counts, 255).astype(np.uint8).tobytes(),
            "large": counts[counts >= 255].astype("<u8").tobytes()}


def _read_counts(table: pa.Table) -> list[np.ndarray]:
    found = []
    for small, large in zip(column_bytes(table, "counts", "u1"), column_bytes(table, "large", "<u8")):
        counts = small.astype(np.int64)
        counts[small == 255] = large
        found.append(counts)
    return found


def _ask(table: pa.Table, order: int, slices: int, bits: int) -> pa.Table:
    """Counts of a block's n-grams in its own training texts, one row for every slice."""
    seq = Sequences(table.column("data").to_pylist(), order, bits)
    counts = seq.counts(np.array(table.column("trains").to_pylist(), bool))
    begin = seq.keys == seq.begin
    bounds = slice_bounds(seq.keys, slices)
    block = table.column("block")[0].as_py()
    rows = [{"slice": k, "block": block, "keys": _sent_keys(seq.keys[a:b], bits), **_sent_counts(counts[a:b]),
             "begins": int(counts[a:b][begin[a:b]].sum())}
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    return pa.Table.from_pylist(rows, pa.schema([
        ("slice", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
        ("large", pa.binary()), ("begins", pa.int64())]))


def _answer(table: pa.Table, bits: int) -> pa.Table:
    """Adds up what all blocks counted in a slice and tells each block, in its keys' order.

    Each block is also told the tokens and types of the slice, whose sums over all slices it needs.
    """
    asked = [_read_keys(data, bits) for data in table.column("keys").to_pylist()]
    keys, numbers = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(numbers, weights=np.concatenate(_read_counts(table)), minlength=len(keys)).astype(np.int64)
    begins = sum(table.column("begins").to_pylist())
    single = totals[(keys >> np.uint64(64 - bits)) & np.uint64(1) == 1]
    told = np.split(totals[numbers], np.cumsum([len(a) for a in asked])[:-1])
    tokens, types = int(single.sum()) - begins, int((single > 0).sum()) - (begins > 0)
    blocks = table.column("block").to_pylist()
    slice_ = table.column("slice")[0].as_py()
    return pa.Table.from_pylist(
        [{"block": block, "slice": slice_, **_sent_counts(own), "tokens": tokens, "types": types}
         for block, own in zip(blocks, told)],
        pa.schema([("block", pa.int32()), ("slice", pa.int32()), ("counts", pa.binary()), ("large", pa.binary()),
                   ("tokens", pa.int64()), ("types", pa.int64())]))


def _score(docs: pa.Table, told: pa.Table, order: int, prior: float, bits: int) -> pa.Table:
    seq = Sequences(docs.column("data").to_pylist(), order, bits)
    tokens, types = (sum(told.column(c).to_pylist()) for c in ("tokens", "types"))
    counts = np.concatenate(_read_counts(told.sort_by("slice")))
    automaton = BackoffAutomaton(seq, counts, tokens, types, prior)
    rows, loaded = [], 0
    bounds = np.append(seq.starts, len(seq.words))
    for start, length in zip(seq.starts.tolist(), seq.lengths):
        if start >= loaded:
            loaded = int(bounds[min(np.searchsorted(bounds, start + _ARC_TOKENS), len(seq.starts))])
            automaton.load(start, loaded)
        known = counts[seq.grams[0][start + 1:start + length]]
        begin = int(seq.grams[0][start]) if order > 1 else len(seq.keys)
        base = float(np.log10((known + 1.0) / (tokens + types + 1)).sum())
        rows.append((length - 1, int((known > 0).sum()), base, automaton.score(start + 1, start + length, begin)))
    n_tokens, n_known, base, score = zip(*rows)
    return pa.table({
        "key": docs.column("key"), "trains": docs.column("trains"), "n_tokens": pa.array(n_tokens, pa.int64()),
        "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([tokens] * len(rows), pa.int64()),
        "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})


def score_documents(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text",
                    order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Per row of ``docs``: ``key``, ``trains``, token counts and log10 probabilities.

    The model learns from the rows where ``trains`` is true and scores all.
    ``n_tokens`` counts the words (A-Z in lower case) and one end, ``n_known``
    those that occur in training, ``train_tokens`` all in training.
    ``base_score`` sums the add-one estimates of single words, ``score`` is the
    text's log-probability under the model. NULL and empty texts have only their
    end. With nothing to train on, every token is unknown. Repeated rows count
    and are scored each; other columns are left out. A text is scored whole.
    """
    blocks = block_count(docs, text, _BLOCK_BYTES)
    # Hashes grow with the corpus: an n-gram meets another's hash with a chance near one in a million.
    bits = min(64, (blocks * _BLOCK_BYTES * order // 4).bit_length() + 21)
    dealt = docs.select(block_of(F.col(key), blocks), F.col(key).alias("key"),
                        F.coalesce(trains, F.lit(False)).alias("trains"), utf8(text).alias("data"))
    kind = dealt.schema["key"].dataType.simpleString()
    asked = dealt.groupBy("block").applyInArrow(
        lambda table: _ask(table, order, blocks, bits),
        "slice int, block int, keys binary, counts binary, large binary, begins long")
    told = asked.groupBy("slice").applyInArrow(
        lambda table: _answer(table, bits),
        "block int, slice int, counts binary, large binary, tokens long, types long")
    scored = dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda left, right: _score(left, right, order, prior, bits),
        f"key {kind}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("key", key)


def document_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores all ``documents``; one in seven, by a checksum of its id, is held out of training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
