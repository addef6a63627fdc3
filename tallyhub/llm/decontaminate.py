"""Finds passages of benchmark items in training documents, and removes them.

An item's windows are its runs of ten words. They are sent to the executors as a
set of hashes; each document's windows are looked up there and every hit is
checked word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhub.llm.words import LOWER_ASCII, free_name, utf8
from tallyhub.sources.tables import table_path

WINDOW = 10
#: Bytes of item texts per pass over the documents. Larger benchmarks take several passes.
PASS_BYTES = 64_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20

#: Words are runs of letters a-z, digits and non-ASCII characters, after lower-casing A-Z.
_TO_WORDS = bytes(LOWER_ASCII[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def _hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` ids."""
    n = max(0, len(ids) - width + 1)
    out = ids[:n].astype(np.uint64)
    for k in range(1, width):
        out *= _ODD
        out += ids[k:k + n].astype(np.uint64)
    out *= _ODD
    return out ^ (out >> np.uint64(29))


class WindowSet:
    """The windows of some items, by length, as sorted hashes with their places in the items' words.

    Takes about 40 bytes a word while it is built and 25 afterwards.
    """

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        own = []
        for _, data in items:
            words = data.translate(_TO_WORDS).split()
            own.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words),
                                   np.int32, len(words)))
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        self.ids = np.concatenate([np.zeros(0, np.int32), *own])
        del own
        self.starts = np.cumsum(sizes) - sizes
        widths = np.minimum(sizes, WINDOW)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.filters: dict[int, np.ndarray] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            hashes = _hashes(self.ids, width)
            counts = np.where(widths == width, sizes - width + 1, 0)
            places = np.arange(counts.sum()) + np.repeat(self.starts - np.cumsum(counts) + counts, counts)
            hashes = hashes[places]
            order = np.argsort(hashes, kind="stable")
            hashes, places = hashes[order], places[order]
            kept = ~self._repeats(hashes, places, width)
            self.windows[width] = hashes, places = hashes[kept], places[kept]
            bits = min(26, max(_FILTER_BITS, (4 * len(hashes)).bit_length()))
            self.filters[width] = np.zeros(1 << bits, bool)
            self.filters[width][hashes >> np.uint64(64 - bits)] = True

    def _owners(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def _repeats(self, hashes: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Whether a window is the same as the one before it, in the same item."""
        at = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        at = at[self._owners(places[at]) == self._owners(places[at - 1])]
        for k in range(width):
            at = at[self.ids[places[at] + k] == self.ids[places[at - 1] + k]]
        out = np.zeros(len(hashes), bool)
        out[at] = True
        return out

    def _holders(self, window: np.ndarray, first: int, last: int) -> set:
        """The items that hold ``window``, among those filed under its hash from ``first`` to ``last``."""
        places = self.windows[len(window)][1][first:last]
        for k, word in enumerate(window):
            places = places[self.ids[places + k] == word]
        return {self.items[owner] for owner in self._owners(places).tolist()}

    def find(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Per text: its number of words, the merged runs of hit words, and the items found."""
        ids, starts = [], [0]
        for data in texts:
            words = data.translate(_TO_WORDS).split()
            ids.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)))
            ids.append(np.zeros(1, np.int32))  # id 0 is in no window, so none spans two texts
            starts.append(starts[-1] + len(words) + 1)
        joined = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        change = np.zeros(len(joined) + 1, np.int32)
        items = defaultdict(set)
        for width, (known, _) in self.windows.items():
            hashes = _hashes(joined, width)
            shift = np.uint64(65 - len(self.filters[width]).bit_length())
            at = np.flatnonzero(self.filters[width][hashes >> shift])
            first = np.searchsorted(known, hashes[at])
            last = np.searchsorted(known, hashes[at], side="right")
            at, first, last = at[first < last], first[first < last], last[first < last]
            owners = np.searchsorted(starts, at, side="right") - 1
            holders: dict[bytes, set] = {}
            for place, owner, low, high in zip(at.tolist(), owners.tolist(), first.tolist(), last.tolist()):
                window = joined[place:place + width]
                name = window.tobytes()
                if name not in holders:
                    holders[name] = self._holders(window, low, high)
                if holders[name]:
                    items[owner] |= holders[name]
                    change[place] += 1
                    change[place + width] -= 1
        out = []
        for k in range(len(texts)):
            begin, end = starts[k], starts[k + 1] - 1
            runs = []
            if k in items:
                hit = np.concatenate([[0], np.cumsum(change[begin:end]) > 0, [0]]).astype(np.int8)
                edges = np.flatnonzero(np.diff(hit)).tolist()
                runs = list(zip(edges[::2], edges[1::2]))
            out.append((end - begin, runs, items.get(k, set())))
        return out


#: The last window set that this worker built, by name; its next tasks use it again.
_BUILT: dict[str, WindowSet] = {}


def _window_set(name: str, items: Broadcast) -> WindowSet:
    if name not in _BUILT:
        _BUILT.clear()
        _BUILT[name] = WindowSet(items.value)
    return _BUILT[name]


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.list_(pa.int64()))),
                    ("items", pa.list_(pa.string()))])
_FOUND_SQL = T.StructType().add("n_words", "long").add(
    "runs", T.ArrayType(T.ArrayType(T.LongType()))).add("items", T.ArrayType(T.StringType()))


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` and a struct column ``found``, which replaces a column of that name.

    ``found.n_words`` counts the text's words, ``found.runs`` lists the runs
    (first, end) of words inside any occurrence of an item's window, and
    ``found.items`` the ids of the items found, sorted as text. Items of fewer
    than ten words are one window each; items and texts without words (NULL,
    empty) match nothing. A repeated id stands for all its texts; an item with a
    NULL id counts for ``runs`` only.

    Items are sent out in parts of at most about 64 MB of text, with one pass
    over the documents each.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), utf8(item_text).alias("data"))
    size = items.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    part = F.pmod(F.xxhash64("item", "data"), F.lit(parts))
    columns = [c for c in docs.columns if c != "found"]
    out = docs.select(*columns, F.lit(None).cast(_FOUND_SQL).alias("found"))
    schema = out.schema
    for k in range(parts):
        rows = items.where(part == k).distinct().collect()
        windows = docs.sparkSession.sparkContext.broadcast(
            [(r["item"], bytes(r["data"])) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], windows=windows, name=uuid4().hex) -> Iterator[pa.RecordBatch]:
            known = _window_set(name, windows)
            for batch in batches:
                *kept, before, data = batch.columns
                rows = []
                for start in range(0, len(batch), 500):
                    rows += known.find(data.slice(start, 500).to_pylist())
                found = [{"n_words": n, "runs": _merged(runs + [tuple(r) for r in old["runs"]] if old else runs),
                          "items": sorted((items - {None}) | set(old["items"] if old else ()))}
                         for (n, runs, items), old in zip(rows, before.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(found, _FOUND)], names=batch.schema.names[:-1])

        out = out.withColumn(free_name(out, "data"), utf8(text)).mapInArrow(run, schema)
    return out


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, as they were."""
    found = with_benchmark_hits(docs, benchmark, text)
    return found.where(F.size("found.runs") == 0).select(*docs.columns)


def cut_words(text: str, runs: list[list[int]]) -> str:
    """``text`` without the bytes from the first to the last word of each run."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.translate(_TO_WORDS))]
    kept, at = [], 0
    for first, end in runs:
        kept.append(data[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``docs``; hit words are cut from their texts."""
    cut = F.udf(cut_words, "string", useArrow=False)
    found = with_benchmark_hits(docs, benchmark, text)
    clean = F.when(F.size("found.runs") > 0, cut(F.col(text), F.col("found.runs"))).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*docs.columns)


def benchmark_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in passages of ``benchmark``, and of which items."""
    docs = spark.read.parquet(table_path(root, "documents"))
    narrow = docs.select("doc_id", "text")
    found = with_benchmark_hits(narrow, spark.read.parquet(table_path(root, "benchmark")))
    hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
