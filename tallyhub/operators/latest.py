"""First or last row per key.

The row is chosen with ``max_by`` / ``min_by`` over an ordering struct inside
a ``groupBy``. Unlike a ``row_number`` window this aggregates map-side before
the shuffle: every task ships at most one candidate row per key, so a key that
holds a third of all rows (or the NULL key) does not pile up in one task.

Ordering structs compare field by field with NULL lowest, so ``(time, id)``
ranks a NULL time below every real time and breaks ties on ``id``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 latest: bool = True) -> DataFrame:
    """One row per distinct ``keys`` value: the greatest (or least) by ``order``.

    NULL keys form one group like any other value. The chosen row travels as
    one struct of all of ``df``'s columns, so select the needed columns first.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    ordering = F.struct(*_cols(order))
    chooser = F.max_by if latest else F.min_by
    return (
        df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
        .agg(chooser(payload, ordering).alias("__row"))
        .select("__row.*")
    )


def latest_per_key_keep_null(df: DataFrame, key: str, order: Sequence[Column | str],
                             rank_col: str | None = None, latest: bool = True,
                             row_id: Sequence[str] | None = None) -> DataFrame:
    """Latest row per non-NULL ``key``; every row with a NULL ``key`` is kept.

    With ``rank_col`` the kept latest rows get 1 there and NULL-key rows NULL,
    the shape of a ``CASE WHEN key IS NOT NULL THEN ROW_NUMBER() ...`` filter.

    With ``row_id`` (columns unique per row) this is a single aggregation:
    rows group by the key, and NULL-key rows by their own identity, so each is
    a group of one. Without it the NULL-key rows are split off and unioned
    back, which evaluates ``df`` twice.
    """
    if row_id:
        ident = F.when(F.col(key).isNull(), F.struct(*[F.col(c) for c in row_id]))
        payload = F.struct(*[F.col(c) for c in df.columns])
        chooser = F.max_by if latest else F.min_by
        out = (
            df.groupBy(F.col(key).alias("__k"), ident.alias("__i"))
            .agg(chooser(payload, F.struct(*_cols(order))).alias("__row"))
            .select("__row.*")
        )
        if rank_col:
            out = out.withColumn(rank_col, F.when(F.col(key).isNotNull(), F.lit(1)).cast("int"))
        return out
    keyed = pick_per_key(df.where(F.col(key).isNotNull()), [key], order, latest)
    unkeyed = df.where(F.col(key).isNull())
    if rank_col:
        keyed = keyed.withColumn(rank_col, F.lit(1).cast("int"))
        unkeyed = unkeyed.withColumn(rank_col, F.lit(None).cast("int"))
    return keyed.unionByName(unkeyed)
