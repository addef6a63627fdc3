"""Packs token ids of documents into rows of fixed length for training.

Documents are packed by best-fit decreasing: the longest remaining piece goes
into the fullest row that still has room for it. A segment tree over the free
lengths finds that row in as many steps as the row length has bits. A document
longer than a row fills whole rows first, and its rest is packed like any other,
so no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm.bpe import default_ranks, read_ranks, shared_encoder
from tallyhub.llm.words import utf8
from tallyhub.sources.tables import table_path

#: Documents are packed together in groups of about so many tokens, which bounds a task's memory.
GROUP_TOKENS = 8_000_000

SCHEMA = ("rows int, row_tokens int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
          "resets array<int>, doc_ids array<long>, doc_starts array<long>, lengths array<int>")


class FreeRows:
    """Open rows by free length, in a segment tree of counts."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, free: int, by: int) -> None:
        node = self._leaves + free
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, row: int, free: int) -> None:
        if free:
            self._rows[free].append(row)
            self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least free length of at least ``need``, and that length."""
        count, node = self._count, self._leaves + need
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._rows[free].pop(), free


def best_fit_rows(lengths: list[int], row_length: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, start, length) that hold every token of every document once."""
    rows: list[list[tuple[int, int, int]]] = []
    rest = []
    for doc, length in enumerate(lengths):
        whole = length - length % row_length
        rows.extend([(doc, start, row_length)] for start in range(0, whole, row_length))
        if length > whole:
            rest.append((doc, whole, length - whole))
    free = FreeRows(row_length)
    for piece in sorted(rest, key=lambda p: (-p[2], p[0])):
        found = free.take(piece[2])
        if found is None:
            rows.append([])
            found = len(rows) - 1, row_length
        rows[found[0]].append(piece)
        free.put(found[0], found[1] - piece[2])
    return rows


def _matrix(docs: list[int], ids: list[np.ndarray], length: int, end: int, kind: str) -> dict:
    """One packed group. Unused places at the end of a row hold ``end`` and position 0."""
    rows = best_fit_rows([len(x) for x in ids], length)
    tokens = np.full((len(rows), length), end, kind)
    positions = np.zeros((len(rows), length), kind)
    count = np.arange(length, dtype=kind)
    bounds, resets, owners, starts, sizes = [0], [], [], [], []
    for r, pieces in enumerate(rows):
        at = 0
        for doc, start, size in pieces:
            tokens[r, at:at + size] = ids[doc][start:start + size]
            positions[r, at:at + size] = count[:size]
            resets.append(r * length + at)
            owners.append(docs[doc])
            starts.append(start)
            sizes.append(size)
            at += size
            bounds.append(bounds[-1] + size)
    return {"rows": len(rows), "row_tokens": length, "token_ids": tokens.tobytes(),
            "position_ids": positions.tobytes(), "cu_seqlens": bounds, "resets": resets,
            "doc_ids": owners, "doc_starts": starts, "lengths": sizes}


def pack_documents(docs: DataFrame, ranks_path: str, row_length: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Token matrices of ``row_length`` columns, one per group of documents.

    ``token_ids`` and ``position_ids`` are matrices of ``rows`` times
    ``row_tokens`` little-endian unsigned integers, 16 bits wide if the
    vocabulary allows and 32 otherwise. Segments are listed in order:
    ``cu_seqlens`` sums their lengths, ``resets`` is the place in the matrix
    where the position starts again from 0, ``doc_ids`` and ``doc_starts`` say
    whose tokens they are and from which on.

    Each document ends with one more token, the first id after the vocabulary,
    so NULL and empty texts take one place and no document is missing. No
    documents give no matrices. Other columns are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = pa.schema([
        ("rows", pa.int32()), ("row_tokens", pa.int32()), ("token_ids", pa.binary()),
        ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
        ("resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks.value)
        end = encoder.size
        kind = "<u2" if max(end, row_length) < 1 << 16 else "<u4"
        keys: list[int] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                encoded = encoder.encode(d.decode() for d in part.column(1).to_pylist())
                ids.extend(np.append(np.frombuffer(x, "<u4"), end).astype(kind) for x in encoded)
                keys.extend(part.column(0).to_pylist())
                held += sum(map(len, ids[-len(part):]))
                if held >= GROUP_TOKENS:
                    yield pa.RecordBatch.from_pylist([_matrix(keys, ids, row_length, end, kind)], schema)
                    keys, ids, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_matrix(keys, ids, row_length, end, kind)], schema)

    return docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("data")).mapInArrow(run, SCHEMA)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into rows of 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), default_ranks())
