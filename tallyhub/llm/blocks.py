"""Blocks of documents that ask slices of the key space about what they hold.

Some statistics, such as how often a phrase occurs in the whole corpus, are too
many to send to every task and too many to shuffle one row each. Documents are
dealt into blocks of bounded size. A block sends each distinct key it holds once,
packed into one binary row per slice of the key space; a slice answers each block
in the order of its keys. Frequent keys reach a slice once per block, however
often they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.words import utf8

#: Text per block, give or take one document.
BLOCK_BYTES = 8_000_000


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed for all texts of ``docs``; there is always one."""
    total = docs.agg(F.sum(F.octet_length(utf8(text)).cast("long"))).first()[0] or 0
    return 1 + total // block_bytes


def block_of(key: Column, blocks: int) -> Column:
    """A document's block depends on its key only, so every pass finds the same blocks."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")


def slice_bounds(keys: np.ndarray, slices: int) -> list[int]:
    """Places at which sorted 64-bit keys pass from one of ``slices`` equal ranges to the next."""
    edges = np.array([(k << 64) // slices for k in range(slices)], np.uint64)
    return [*np.searchsorted(keys, edges).tolist(), len(keys)]


def column_bytes(table: pa.Table, name: str, kind: str) -> list[np.ndarray]:
    """The binary values of a column as arrays of numbers."""
    return [np.frombuffer(value, kind) for value in table.column(name).to_pylist()]
