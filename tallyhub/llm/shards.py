"""Stable sharding by jump consistent hashing, and gapless places within shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhub.sources.sinks import checkpoint
from tallyhub.sources.tables import table_path


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash").

    A key's jumps do not depend on the number of shards; its shard is the last
    one it jumps to below that number. One more shard so only takes keys away
    from the others.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def of(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards).astype(np.int32))

    return of(F.xxhash64(key))


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in ``slot``, which replaces a column of that name.

    The rows are written to the shared checkpoint folder first, so that every
    later pass sees them in the same partitions and order. A row's slot is its
    place among its partition's rows of that shard plus the rows of the shard
    in earlier partitions. No task ever holds a whole shard, whatever the keys.
    """
    fixed = (checkpoint(df).withColumn("__part", F.spark_partition_id())
             .withColumn("__at", F.monotonically_increasing_id()))
    before = Window.partitionBy("__s").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (fixed.groupBy(F.col(shard).alias("__s"), F.col("__part").alias("__p"))
               .agg(F.count("*").alias("__n"))
               .select("__s", "__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = Window.partitionBy(shard, "__part").orderBy("__at")
    return (fixed.withColumn("__place", F.row_number().over(place) - 1)
            .join(offsets, (F.col(shard) == F.col("__s")) & (F.col("__part") == F.col("__p")))
            .withColumn("__slot", F.col("__start") + F.col("__place"))
            .select(*(c for c in df.columns if c != slot), "__slot").withColumnRenamed("__slot", slot))


def document_shards_job(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard after adding one more.

    ``size`` counts the text's UTF-8 bytes (none for NULL) and 8 for the id.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(data).cast("long") + 8).alias("size"),
        F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
