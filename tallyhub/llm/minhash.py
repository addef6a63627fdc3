"""Near-duplicate documents by min-max hashing of their word shingles, confirmed on full sets.

Each permutation of the hashes keeps both its smallest and its largest value. Two
sets agree in either with a chance equal to their similarity, so half as many
permutations give as many samples. Three permutations make a band of six values;
sets with an equal band are candidates. At a similarity of 0.8, all of ``BANDS``
bands differ for one pair in 180,000.

Sets with an equal band form a bucket. Buckets can hold a large part of all
documents, so not all their pairs are compared. First one member of each bucket
is compared with the others; groups found so are joined. Only buckets
whose members are then in several groups go on, with many times
as many members compared each time, until no pair in two groups is left.

Many variants of one text can share their buckets and yet not be alike. Shingles
that only one group has are counted before each further comparison: a set with
too many of them can't be linked to any other group and leaves its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhub.llm.components import connected_components
from tallyhub.llm.words import utf8, words_of
from tallyhub.sources.sinks import run_dir, write_table
from tallyhub.sources.tables import table_path

WIDTH = 4
#: Least size of the intersection, as a percentage of the union, of linked sets.
PERCENT = 80
BANDS, BAND_PERMUTATIONS = 40, 3
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_RANDOM = np.random.default_rng(1)
_FACTORS, _SHIFTS = _RANDOM.integers(0, 1 << 32, (2, BANDS * BAND_PERMUTATIONS), np.uint32)
_FACTORS |= np.uint32(1)  # odd factors permute the numbers of 32 bits
#: In each round, so many times as many members of a bucket are compared with the others.
_GROWTH = 32
#: Shingles hashed at a time; they stay in the processor's cache.
_STEP = 1 << 15
#: Sets whose shingles are listed at a time.
_STEP_SETS = 200


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX2
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(data: bytes, width: int = WIDTH) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word shingles, in order (A-Z in lower case).

    A text of fewer words is one shingle; one without words has none.
    """
    words = words_of(data, lower=True)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = shingles * _MIX + hashes[k:len(words) - width + 1 + k]
    return np.unique(_mixed(shingles))


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of a set's smallest and largest values."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    most = np.zeros(len(_FACTORS), np.uint32)
    rows = max(1, _STEP // len(_FACTORS))
    for at in range(0, len(values), rows):
        permuted = values[at:at + rows, None] * _FACTORS + _SHIFTS
        np.minimum(least, permuted.min(axis=0), out=least)
        np.maximum(most, permuted.max(axis=0), out=most)
    bands = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_PERMUTATIONS):
        for kept in (least, most):
            bands = _mixed(bands * _MIX + kept[k::BAND_PERMUTATIONS])
    return bands


def _packed(shingles: np.ndarray) -> bytes:
    """A set of hashes, cut to 40 bits each."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.reshape(-1).view("<u8")


def _alike(a: bytes, b: bytes, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = sorted((_unpacked(a), _unpacked(b)), key=len)
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[places] == small).sum())
    return 100 * shared >= percent * (len(small) + len(large) - shared)


def _sketches(docs: DataFrame) -> DataFrame:
    """``key``, ``size``, ``name`` and ``bands`` of the set of each row's ``data``."""
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in batch.column(1):
                shingles = shingle_set(data.as_py())
                rows.append((len(shingles), _name(shingles), band_hashes(shingles).view(np.int64)
                             if len(shingles) else []))
            sizes, names, bands = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["key", "size", "name", "bands"])

    return docs.mapInArrow(run, f"key {kind}, size long, name long, bands array<long>")


def _name(shingles: np.ndarray) -> int:
    return xxh64_intdigest(shingles.tobytes(), 0) - (1 << 63)


def _full_sets(docs: DataFrame) -> DataFrame:
    """``name`` and ``full``, the set itself, of rows whose ``data`` has the set of that name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(data.as_py()) for data in batch.column(1)]
            rows = [(name, _packed(own)) for name, own in zip(batch.column(0).to_pylist(), sets) if name == _name(own)]
            names, full = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(full, pa.binary())],
                                             names=["name", "full"])

    return docs.mapInArrow(run, "name long, full binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_alike(a.as_py(), b.as_py(), percent) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    # The set of ``b`` travels with its pair to that of ``a``, which may be in many pairs.
    with_b = pairs.join(sets.select(F.col("name").alias("b"), F.col("full").alias("full_b")), "b")
    both = with_b.join(sets.select(F.col("name").alias("a"), F.col("full").alias("full_a")), "a")
    return both.select("a", "b", "full_a", "full_b").mapInArrow(run, "a long, b long")


def _own_shingles(named: DataFrame, sets: DataFrame) -> DataFrame:
    """``name`` and ``own``, how many of a set's shingles no other group ``of`` of ``named`` has, if any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _STEP_SETS) for whole in batches for k in range(0, len(whole), _STEP_SETS)):
            full = [_unpacked(own.as_py()).view(np.int64) for own in batch.column(2)]
            row = np.repeat(np.arange(len(full)), [len(own) for own in full])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(row)) for k in range(2)), pa.array(np.concatenate(full))],
                names=["name", "of", "shingle"])

    held = named.select("name", "of").distinct().join(sets, "name").select("name", "of", "full").mapInArrow(
        run, "name long, of long, shingle long")
    single = held.groupBy("shingle").agg(F.min("of").alias("x"), F.max("of").alias("y")).where("x = y")
    return held.join(single.select("shingle"), "shingle").groupBy("name").agg(F.count("*").alias("own"))


def _open(rest: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Those ``rest`` of the buckets' members that may still be linked to a set of another group.

    Two sets of different groups share none of the shingles that only one group
    has. That bounds the size of the sets that each can be linked to: ``reach``,
    times ``percent``.
    """
    several = rest.groupBy("bucket").agg(F.min("of").alias("x"), F.max("of").alias("y")).where("x != y")
    named = write_table(rest.join(several.select("bucket"), "bucket"), f"{path}-named")
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    known = named.join(_own_shingles(named, sets), "name", "left").select(
        "bucket", "name", "size", "of", ((100 + percent) * shared - percent * F.col("size")).alias("reach"))
    known = write_table(known, f"{path}-known")
    limits = known.groupBy("bucket").agg(F.min("size").alias("least"), F.max("reach").alias("most"))
    return write_table(known.join(limits, "bucket").where(percent * F.col("least") <= F.col("reach")).where(
        percent * F.col("size") <= F.col("most")).drop("least", "most"), path)


def _links(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame | None:
    """``node`` and ``root`` of all sets linked to others, from ``members`` of buckets."""
    found, groups, count = None, None, 1
    open_ = members.select("bucket", "name", "size", F.col("name").alias("of"), (100 * F.col("size")).alias("reach"))
    # Sets with few shingles of their own lie in the middle of a group and join most of it.
    rank = F.struct(-F.col("reach"), "name")
    while not open_.isEmpty():
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(rank))
        first = write_table(open_.withColumn("place", place).where(F.col("place") <= count).select(
            "bucket", rank.alias("rank_a"), *(F.col(c).alias(f"{c}_a") for c in ("name", "size", "of", "reach"))), f"{folder}/first-{count}")
        pairs = write_table(open_.join(first, "bucket").where(rank > F.col("rank_a")).where("of != of_a").where(
            percent * F.col("size") <= F.col("reach_a")).where(percent * F.col("size_a") <= F.col("reach")).select(
            F.col("name_a").alias("a"), F.col("name").alias("b")).distinct(), f"{folder}/pairs-{count}")
        links = write_table(_confirmed(pairs, sets, percent), f"{folder}/links-{count}")
        if not links.isEmpty():
            found = links if found is None else found.union(links)
            # Whole groups, as each pair within one that is compared again would be for nothing.
            groups = connected_components(found)
        # The first members have now been compared with all others of their buckets.
        last = first.groupBy("bucket").agg(F.max("rank_a").alias("last"))
        rest = open_.join(last, "bucket").where(rank > F.col("last")).select("bucket", "name", "size")
        if groups is None:
            rest = rest.withColumn("of", F.col("name"))
        else:
            rest = rest.join(groups, F.col("name") == F.col("node"), "left").select(
                "bucket", "name", "size", F.coalesce("root", "name").alias("of"))
        open_ = _open(rest, sets, percent, f"{folder}/open-{count}")
        count *= _GROWTH
    return groups


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, per row of ``docs``.

    Rows are linked if their sets of four-word shingles share ``percent`` of
    their union or more. NULL texts and those without words have an empty set and
    are linked with nothing. Equal sets are folded first, so exact copies cost no
    comparison; rows that repeat a key count each by its own text. Keys should be
    filled. Other columns are left out.
    """
    folder = run_dir(docs.sparkSession, "minhash")
    narrow = docs.select(F.col(key).alias("key"), utf8(text).alias("data"))
    marked = write_table(_sketches(narrow), f"{folder}/sketches")
    filled = marked.where("size > 0")
    buckets = filled.select("name", "size", "bands").distinct().select(
        F.explode("bands").alias("bucket"), "name", "size")
    shared = buckets.groupBy("bucket").agg(F.min("name").alias("x"), F.max("name").alias("y")).where("x != y")
    members = write_table(buckets.join(shared.select("bucket"), "bucket"), f"{folder}/members")
    # One row of each set that has a candidate is read again.
    readers = (filled.join(members.select("name").distinct(), "name", "left_semi")
               .groupBy("name").agg(F.min("key").alias("key")))
    texts = narrow.join(readers, "key").select("name", "data")
    sets = write_table(_full_sets(texts), f"{folder}/sets")
    groups = _links(members, sets, percent, folder)
    named = filled.select("name", "key")
    if groups is not None:
        named = named.join(groups, F.col("name") == F.col("node"), "left").select(
            "name", "key", F.coalesce("root", "name").alias("root"))
    else:
        named = named.withColumn("root", F.col("name"))
    least = named.groupBy("root").agg(F.min("key").alias("component_id"))
    of_set = named.select("name", "root").distinct().join(least, "root").select("name", "component_id")
    return marked.join(of_set, "name", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups near copies among all ``documents`` and keeps the one with the smallest id of each."""
    found = near_copies(spark.read.parquet(table_path(root, "documents")))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
