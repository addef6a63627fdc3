"""Where jobs write their tables, and how.

Jobs that persist a table (ingests, snapshots, streaming sinks, models) write
under the shared folder the cluster names in ``spark.checkpoint.dir``, never
under a machine-local temporary folder, so any executor can read the result
and a lost executor cannot take the only copy with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as configured in ``spark.checkpoint.dir``.

    A session that runs on one machine without that setting gets a temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.split("[")[0] == "local":
        value = tempfile.mkdtemp(prefix="tallyhub-")  # one machine: every task reaches it
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tallyhub/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The default mode refuses to overwrite: snapshots are written as new
    versions, never over the folder a running job may still be reading.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back with the written schema so partition values keep their type
    # (a shard string must not come back as a number).
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by materialising it in the shared checkpoint folder.

    Iterative jobs call this every round so that a lost executor recomputes
    one round from the checkpoint, not the whole history, and the plan does
    not grow with the number of rounds.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/tallyhub/rdd-checkpoints")
    return df.checkpoint(eager=True)
