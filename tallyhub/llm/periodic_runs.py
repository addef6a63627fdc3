"""Finds runs: stretches of a text in which the same words come round again and again.

A run of period *q* that goes round four times covers four neighbouring multiples
of *q*, so equal words there mark all candidates; summed over all periods such
grids have about *n* log *n* places. How far a candidate really extends is read
from a grammar of the words, made by recompression: rounds of block compression
(equal neighbours become one block) and pair compression (a block of the "left"
class takes in the next one of the "right" class) until little is left. Equal
stretches get equal symbols except near their edges, so two places are compared
in growing steps on the way up the rounds and in shrinking ones on the way down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm.words import utf8, words_of
from tallyhub.sources.tables import table_path

#: A run has at least so many words, and goes round at least so many times.
LEAST_WORDS, ROUNDS = 6, 4
#: Bytes of text searched together, give or take one text.
_STEP_BYTES = 2_000_000
#: Symbols at which a grammar stops.
_TOP = 16
#: Places on the grids of neighbouring periods that are compared at once.
_GRID_POINTS = 1 << 16
#: Words looked up in each candidate before it goes into a grammar.
_PROBES = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Grammar:
    """The rounds of recompression of a sequence, one after the other in flat arrays.

    For each symbol: ``alike`` counts the equal ones from it on, ``width`` the
    words it stands for, ``first`` is its first part in the round before, and
    ``above`` the symbol of the next round that begins with it, or -1. Each
    round ends with a mark that equals no symbol.
    """

    def __init__(self, words: np.ndarray):
        symbols, width, first = words.astype(np.int64), np.ones(len(words), np.int64), np.full(len(words), -1)
        base, found = 0, []
        while True:
            n = len(symbols)
            starts = np.flatnonzero(np.diff(symbols, prepend=-1))
            sizes = np.diff(starts, append=n)
            alike = np.repeat(starts + sizes, sizes) - np.arange(n)
            above = np.full(n + 1, -1)
            found.append((np.append(symbols, -1), np.append(alike, 0), np.append(width, 0), first, above))
            if len(starts) < _TOP:
                break
            blocks = np.unique(symbols[starts] * (n + 1) + sizes, return_inverse=True)[1]
            left = ((blocks + len(found)).astype(np.uint64) * _MIX) >> np.uint64(63) == 1
            joins = np.append(left[:-1] & ~left[1:], False)
            heads = np.flatnonzero(~np.insert(joins[:-1], 0, False))
            second = np.where(joins[heads], np.append(blocks, 0)[heads + 1] + 1, 0)
            above[starts[heads]] = base + n + 1 + np.arange(len(heads))
            first = np.append(base + starts[heads], base + n)
            width = np.add.reduceat(sizes * width[starts], heads)
            symbols = np.unique(blocks[heads] * (len(blocks) + 1) + second, return_inverse=True)[1]
            base += n + 1
        found[0] = (*found[0][:3], np.full(len(words) + 1, -1), found[0][4])
        self.symbols, self.alike, self.width, self.first, self.above = map(np.concatenate, zip(*found))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from each place of ``a`` on equal those from the other place, in ``b``, on."""
        out = np.zeros(len(a), np.int64)
        open_, x, y = np.arange(len(a)), a, b
        while len(open_):
            up_x, up_y = self.above[x], self.above[y]
            rises = (up_x >= 0) & (up_y >= 0) & (self.symbols[up_x] == self.symbols[up_y])
            x, y = np.where(rises, up_x, x), np.where(rises, up_y, y)
            same = self.symbols[x] == self.symbols[y]
            step = np.where(same, np.minimum(self.alike[x], self.alike[y]), 0)
            out[open_] += step * self.width[x]
            x, y = np.where(same, x + step, self.first[x]), np.where(same, y + step, self.first[y])
            going = x >= 0
            open_, x, y = open_[going], x[going], y[going]
        return out


def _candidates(words: np.ndarray, longest: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which ``rounds`` neighbours on a period's grid are equal.

    Between the first and the last but one of them, a run's words all equal those
    one period on. A few such words are looked up, which leaves little but runs.
    Neighbouring periods are searched together, as a long text has very many.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low, n = 1, len(words)
    while low <= longest // rounds:
        points = n // low + 1
        high = min(longest // rounds + 1, low + max(1, min(low // 8, _GRID_POINTS // points)))
        period = np.arange(low, high)
        grid = words.take(np.outer(period, np.arange(points)), mode="clip") if high > low + 1 else words[None, ::low]
        row, column = np.nonzero(grid[:, 1:] == grid[:, :-1])
        period = period[row]
        at = column * period
        inside = at + (rounds - 1) * period < n
        at, period = at[inside], period[inside]
        for k in range(2, rounds):
            equal = words[at + k * period] == words[at]
            at, period = at[equal], period[equal]
        for k in range(1, _PROBES + 1):
            probe = at + (rounds - 2) * period * k // (_PROBES + 1)
            equal = words[probe] == words[probe + period]
            at, period = at[equal], period[equal]
        if low == 1:
            first = np.diff(at, prepend=-2) > 1  # equal neighbours are one run
            at, period = at[first], period[first]
        places.append(at)
        periods.append(period)
        low = high
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS, rounds: int = ROUNDS) -> list[np.ndarray]:
    """For each sequence of numbers from 0 on, rows of (start, length, period) of all its runs.

    Runs are in order of start, then period, and each has its smallest period.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    top = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    # A number of its own after each text keeps runs from crossing texts.
    whole = np.concatenate([part for k, t in enumerate(texts) for part in (t, [top + k])]).astype(np.int32)
    at, period = _candidates(whole, int(sizes.max()), rounds)
    owner = np.searchsorted(begins, at, side="right") - 1
    # A grid may go on into the next texts; what it finds there is no run.
    own = at + (rounds - 1) * period < begins[owner] + sizes[owner]
    at, period, owner = at[own], period[own], owner[own]
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    held = np.unique(owner)
    if not len(held):
        return runs
    # Only texts with candidates go into the grammar.
    some = np.concatenate([whole[begins[k]:begins[k] + sizes[k] + 1] for k in held.tolist()])
    moved = np.cumsum(sizes[held] + 1) - sizes[held] - 1
    place = at - begins[owner] + moved[np.searchsorted(held, owner)]
    after = Grammar(some).common(place, place + period)
    last = len(some)
    before = Grammar(some[::-1]).common(last - place - period, last - place)
    length = before + period + after
    start = at - before - begins[owner]
    long = length >= np.maximum(least, rounds * period)
    rows = np.stack([owner, start, length, period], axis=1)[long]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.append(True, (np.diff(rows[:, :3], axis=0) != 0).any(axis=1))[:len(rows)]]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    bounds = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
    for k in held.tolist():
        runs[k] = rows[bounds[k]:bounds[k + 1], 1:]
    return runs


def without_rounds(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first round."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each part have a bounded size, give or take one text."""
    for batch in batches:
        total = np.cumsum([len(d) for d in batch.column(1).to_pylist()]) // _STEP_BYTES
        edges = [0, *(np.flatnonzero(np.diff(total)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  least: int = LEAST_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """Per row of ``docs``: ``key``, ``runs`` and ``collapsed``.

    ``runs`` lists every run as (start, length, period) in words, by start, then
    period. A run's words equal those one period on; it has the smallest such
    period, goes round ``rounds`` times or more, has at least ``least`` words,
    and no neighbouring word extends it. ``collapsed`` is the text with only the
    first round of each run, its words joined by one space.

    NULL and empty texts have no runs and collapse to an empty text. Rows that
    repeat a key are searched each on its own; other columns are left out. A
    text is searched whole, so one task holds the longest text.
    """
    narrow = docs.select(F.col(key).alias("key"), utf8(text).alias("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            numbers: dict[bytes, int] = {}
            texts = [words_of(data) for data in batch.column(1).to_pylist()]
            found = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                               for words in texts], least, rounds)
            kept = [b" ".join(without_rounds(words, runs)) for words, runs in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([runs.tolist() for runs in found], pa.list_(pa.list_(pa.int64()))),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "runs", "collapsed"])

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, runs array<array<long>>, collapsed string").select(
        F.col("key").alias(key), "runs", "collapsed")


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, its number of runs, the run that goes round most often
    (ties: smallest start, then period) and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, key, text)
    # Whole numbers compare exactly: a run goes round more often if length * other period is larger.
    best = F.aggregate("runs", F.lit(None).cast("array<long>"), lambda best, run: F.when(
        best.isNull() | (run[1] * best[2] > best[1] * run[2]), run).otherwise(best))
    lines = F.concat_ws("", F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.cast("array<string>")),
                                                                     F.lit("\n"))))
    return found.withColumn("best", best).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("best")[0].alias("start"),
        F.col("best")[1].alias("length"), F.col("best")[2].alias("period"),
        F.expr("1000 * best[1] div best[2]").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def run_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of repeated words in every text of ``documents``."""
    return run_digests(spark.read.parquet(table_path(root, "documents")))
