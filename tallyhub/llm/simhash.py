"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in at most *r* bits also differ by at most *r* in their
population counts, taken over the whole or summed over parts. Distinct
fingerprints are laid into tiles with equal counts in each 16-bit quarter. Pairs
of tiles whose counts are further apart than *r* are skipped; the others are
compared in full by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhub.llm.components import connected_components
from tallyhub.llm.words import free_name, utf8, words_of
from tallyhub.sources.sinks import run_dir, write_table
from tallyhub.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints in a tile at most; two tiles are compared in one 8 MB matrix.
TILE = 1024


def fingerprint(data: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = words_of(data, lower=True)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) \
        if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        octets = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits``, the 64-bit fingerprint as a signed long, for each row of ``docs``."""
    narrow = docs.select(key, utf8(text).alias("bits"))
    kind = narrow.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(d.as_py(), width) for d in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], names=batch.schema.names)

    return narrow.mapInArrow(run, f"`{key}` {kind}, bits long")


def _cell(bits: Column) -> Column:
    """The population counts of the four quarters, as one number with 5 bits each."""
    quarters = [F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    return sum((F.shiftleft(count, 5 * k) for k, count in enumerate(quarters)), F.lit(0)).cast("int")


def _near_cells(cell: int, radius: int) -> list[int]:
    """Cells from ``cell`` on whose counts differ from its by at most ``radius`` in sum."""
    counts = [cell >> 5 * k & 31 for k in range(4)]
    near = []
    for steps in product(range(-radius, radius + 1), repeat=4):
        moved = [c + s for c, s in zip(counts, steps)]
        if sum(map(abs, steps)) <= radius and all(0 <= c <= 16 for c in moved):
            near.append(sum(c << 5 * k for k, c in enumerate(moved)))
    return [c for c in near if c >= cell]


def _tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Cuts fingerprints in order of their cells into tiles of one cell each."""
    schema = pa.schema([("cell", pa.int32()), ("first", pa.int64()), ("tile", pa.binary()),
                        ("near", pa.list_(pa.int32()))])
    for batch in batches:
        cells, bits = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        starts = [*np.flatnonzero(np.diff(cells, prepend=-1)).tolist(), len(bits)]
        yield pa.RecordBatch.from_pylist(
            [{"cell": int(cells[a]), "first": int(bits[at]), "tile": bits[at:min(at + TILE, b)].tobytes(),
              "near": _near_cells(int(cells[a]), radius)}
             for a, b in zip(starts, starts[1:]) for at in range(a, b, TILE)], schema)


def chains(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` bits between two tiles: at most one per member.

    Members of a component, found by passing on the smallest label, are chained
    in order, so a large group of near copies gives no more links than members.
    """
    linked = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return a[:0], a[:0]
    linked = linked[np.ix_(rows, columns)]
    members = np.concatenate([a[rows], b[columns]])
    _, label = np.unique(members, return_inverse=True)
    far = len(members)
    while True:
        mine, other = label[:len(rows)], label[len(rows):]
        new = np.concatenate([
            np.minimum(mine, np.where(linked, other[None, :], far).min(axis=1)),
            np.minimum(other, np.where(linked, mine[:, None], far).min(axis=0))])
        if (new == label).all():
            break
        label = new
    order = np.lexsort((members, label))
    members, label = members[order], label[order]
    same = (label[1:] == label[:-1]) & (members[1:] != members[:-1])
    return members[1:][same], members[:-1][same]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chains(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), radius)
                 for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64))
             for k in (0, 1)], names=["a", "b"])


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other."""
    ordered = (distinct.select(_cell(F.col("bits")).alias("cell"), "bits")
               .repartitionByRange("cell", "bits").sortWithinPartitions("cell", "bits"))
    tiles = ordered.mapInArrow(
        lambda batches: _tiles(batches, radius), "cell int, first long, tile binary, near array<int>")
    right = tiles.select("cell", F.col("first").alias("first_b"), F.col("tile").alias("tile_b"))
    left = tiles.select(F.col("cell").alias("own"), "first", "tile", F.explode("near").alias("cell"))
    return (left.join(right, "cell").where("own < cell or first <= first_b").select("tile", "tile_b")
            .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``key``, ``bits`` and ``component_id``, the smallest key reachable by links, per row of ``docs``.

    Two rows are linked if their fingerprints differ in ``radius`` bits or
    fewer. Texts without words (NULL, empty) share fingerprint 0 and are linked
    like any others. Equal fingerprints are folded before the comparison. Keys
    should be filled; rows that repeat a key are linked by their texts only.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    marked = write_table(fingerprints(docs, key, text, width), f"{folder}/fingerprints")
    distinct = write_table(marked.groupBy("bits").agg(F.min(key).alias("least")), f"{folder}/distinct")
    roots = connected_components(near_links(distinct, radius))
    grouped = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.select("bits", "root").join(least, "root").select(
        F.col("bits").alias("__bits"), "component_id")
    return marked.join(named, F.col("bits") == F.col("__bits")).select(key, "bits", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its group of near copies, as they were.

    Rows that repeat that key stay together.
    """
    found = near_duplicates(docs, key, text)
    name = free_name(docs, "gone")
    gone = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(gone, F.col(key) == F.col(name), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
