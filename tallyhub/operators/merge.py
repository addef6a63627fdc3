"""Keyed upsert of a snapshot table (type-1 merge).

Parquet has no atomic in-place merge, so a merge writes a new snapshot
version beside the one it read: rows of the source replace target rows with
the same key in every column (NULLs included), new keys are inserted, target
keys absent from the source stay, nothing is deleted. A NULL key never
matches (plain equality), so NULL-key source rows are always inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Refuse a source with a repeated non-NULL key: the merge would be ambiguous."""
    dup = (
        source.where(F.col(key).isNotNull())
        .groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    )
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {key}={dup[0][0]!r}")


def upsert(target: DataFrame | None, source: DataFrame, key: str,
           check_unique: bool = True) -> DataFrame:
    """The merged table: source rows, plus target rows whose key the source lacks.

    The target's columns are aligned to the source's by name. With no target
    (first load) the result is the source itself.
    """
    if check_unique:
        assert_unique_keys(source, key)
    if target is None:
        return source
    keys = source.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"))
    kept = target.join(keys, F.col(key) == F.col("__key"), "left_anti")
    return source.unionByName(kept.select(*source.columns))
