"""Streaming jobs over the tracking log and the session shards.

Each job reads its table as a file stream (new files dropped into the table's
folder are new input), keeps its progress in a checkpoint under the shared
folder, and maintains its result in a table. Restarting a job with the same
checkpoint resumes after the last committed micro-batch: rows are neither
skipped nor counted twice, because the source offsets, the aggregation state
and the sink commit are all recorded in that checkpoint.

The aggregations need no watermark: late rows must still update old groups,
so the state keeps every group. With the RocksDB state store provider the
state lives on executor disk and scales with the number of groups.

The result table is written with ``foreachBatch``: a micro-batch appends its
changed groups, so it writes as much as it changes, however large the table is.
Readers take each group's row from the latest batch that changed it. After every
``FOLD_AFTER`` batches these rows are written as one whole table, from which later
reads start. Each batch is tagged with its id; one already applied (replayed
after a restart) is skipped without reading the table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.dates import midnight
from tallyhub.operators.latest import pick_per_key
from tallyhub.plans import shipments as sh
from tallyhub.sources import schemas
from tallyhub.sources.snapshots import SnapshotTable
from tallyhub.sources.tables import Tables, norm_key

BATCH_COLUMN = "_batch_id"
#: Marks a version that holds every row and not only a batch's changes.
WHOLE = "whole"
FOLD_AFTER = 32


def _parts(table: SnapshotTable) -> list[int]:
    """The versions that make up the current table: the last whole one and the changes since."""
    parts = []
    for version in reversed(table.committed()):
        parts.append(version)
        if table.tag(version).endswith(WHOLE):
            break
    return parts


def current_rows(spark: SparkSession, table_dir: str, key: list[str]) -> DataFrame | None:
    """Each ``key``'s row as of the latest batch that changed it; None before the first batch."""
    table = SnapshotTable(spark, table_dir)
    parts = _parts(table)
    if not parts:
        return None
    rows = spark.read.parquet(*map(table.version_path, parts))
    return pick_per_key(rows, key, [BATCH_COLUMN]) if len(parts) > 1 else rows


def keyed_sink(spark: SparkSession, table_dir: str, key: list[str],
               fold_after: int = FOLD_AFTER) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that keeps the newest row per ``key``.

    A batch holds each key once. Changes that a whole table has replaced are
    removed when the next one is written, if this writer made them.
    """
    table = SnapshotTable(spark, table_dir)
    whole: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        done = table.current_tag()
        if done is not None and int(done.split()[0]) >= batch_id:
            return
        table.write_next(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), tag=str(batch_id))
        if len(_parts(table)) > fold_after:
            whole.append(table.write_next(current_rows(spark, table_dir, key), tag=f"{batch_id} {WHOLE}"))
            if len(whole) > 1:  # someone may still read what the newest one replaced
                table.remove_own(before=whole[-2])

    return write


def _run(query_df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    q = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _maintained(changes: DataFrame, work_dir: str, key: list[str]) -> DataFrame:
    """Runs the stream until its input is used up and returns the table it maintains by ``key``."""
    spark, table = changes.sparkSession, f"{work_dir}/table"
    _run(changes, keyed_sink(spark, table, key), f"{work_dir}/checkpoint")
    current = current_rows(spark, table, key)
    return spark.createDataFrame([], changes.schema) if current is None else current.drop(BATCH_COLUMN)


def latest_status_stream(spark: SparkSession, root: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each request's latest event and distinct-event count, kept current.

    Replays are dropped by a stateful de-duplication on ``Id``; the per-request
    aggregate keeps the highest-Id event and the count of distinct events.
    """
    events = Tables(spark, root).stream("tracking_events",
                                        max_files_per_trigger=max_files_per_trigger)
    agg = (
        events.where(F.col("ShipmentRequestId").isNotNull())
        .dropDuplicates(["Id"])
        .groupBy(F.col("ShipmentRequestId").alias("request_id"))
        .agg(F.max_by(F.struct("Id", "Status", "CreatedTime"), F.col("Id")).alias("e"),
             F.count(F.lit(1)).alias("event_count"))
        .select("request_id", F.col("e.Id").alias("last_event_id"),
                F.col("e.Status").alias("status"), F.col("e.CreatedTime").alias("created_time"),
                "event_count")
    )
    return _maintained(agg, work_dir, ["request_id"])


def hourly_event_counts_stream(spark: SparkSession, root: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct events per hour and normalised status, kept current."""
    events = Tables(spark, root).stream("tracking_events",
                                        max_files_per_trigger=max_files_per_trigger)
    agg = (
        events.dropDuplicates(["Id"])
        .groupBy(F.timestamp_add("HOUR", F.hour("CreatedTime"), midnight("CreatedTime")).alias("hour"),
                 norm_key("Status").alias("status_key"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return _maintained(agg, work_dir, ["hour", "status_key"])


def carrier_milestones_stream(spark: SparkSession, root: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """First 3PL assignment, pickup and return per order code, kept current.

    The stream of events is joined to the (static) legs table for the order
    code; minimums are insensitive to replays, and a late row simply lowers a
    minimum held in state.
    """
    t = Tables(spark, root)
    events = t.stream("tracking_events", max_files_per_trigger=max_files_per_trigger)
    e = sh.carrier_events(events, t.shipment_legs(), sh.ts(sh.FACT_START))
    s = F.col("status_key")
    agg = (
        e.where(s.isin("active", "3pls_picking", "pickuped", "returned"))
        .groupBy("order_code")
        .agg(F.min(F.when(s.isin("active", "3pls_picking"), F.col("CreatedTime"))).alias("assign_time"),
             F.min(F.when(s == "pickuped", F.col("CreatedTime"))).alias("pickup_time"),
             F.min(F.when(s == "returned", F.col("CreatedTime"))).alias("return_time"))
    )
    return _maintained(agg, work_dir, ["order_code"])


def daily_traffic_stream(spark: SparkSession, root: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily session totals per shard, kept current as shard files arrive."""
    sessions = Tables(spark, root).stream("web_sessions", schemas.WEB_SESSIONS_TOTALS,
                                          max_files_per_trigger=max_files_per_trigger)
    agg = sessions.groupBy(F.col("date").alias("shard")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("totals.visits").alias("visits"),
        F.sum("totals.pageviews").alias("pageviews"),
        F.sum("totals.transactions").alias("transactions"),
        F.sum("totals.totalTransactionRevenue").alias("revenue"),
    )
    return _maintained(agg, work_dir, ["shard"])


def _as_job(fn, name):
    def job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
        from tallyhub.sources.sinks import run_dir
        return fn(spark, root, work_dir or run_dir(spark, name))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


streaming_latest_status_job = _as_job(latest_status_stream, "streaming_latest_status")
streaming_hourly_event_counts_job = _as_job(hourly_event_counts_stream, "streaming_hourly_counts")
streaming_carrier_milestones_job = _as_job(carrier_milestones_stream, "streaming_carrier_milestones")
streaming_daily_traffic_job = _as_job(daily_traffic_stream, "streaming_daily_traffic")
