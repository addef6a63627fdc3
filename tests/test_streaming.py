"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhub.plans import operations_sql, shipments_sql
from tallyhub.streaming import jobs
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_root

TABLES = ["tracking_events", "shipment_legs", "web_sessions"]


def _stage(tmp_path, table):
    """Copy the sf0.001 dimension tables and cut ``table`` into arrival files.

    Each later file also carries a replay of rows from the first one, and the
    last file holds the oldest rows, so rows arrive late.
    """
    src = os.path.join(data_root(), "sf0.001")
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("shipment_legs", "shipment_requests", "web_sessions", "tracking_events"):
        if name != table:
            shutil.copy(os.path.join(src, f"{name}.parquet"), root / f"{name}.parquet")
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = data.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    chunks = [data.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    chunks = [chunks[1], chunks[2], chunks[0]]
    chunks[1] = pa.concat_tables([chunks[1], chunks[0].slice(0, 5)])
    folder = root / f"{table}.parquet"
    folder.mkdir()
    return str(root), folder, chunks


@pytest.mark.parametrize("job,sql,table", [
    (jobs.streaming_latest_status_job, operations_sql.STREAMING_LATEST_STATUS_SQL, "tracking_events"),
    (jobs.streaming_hourly_event_counts_job, operations_sql.STREAMING_HOURLY_EVENT_COUNTS_SQL,
     "tracking_events"),
    (jobs.streaming_carrier_milestones_job, shipments_sql.CARRIER_MILESTONES_SINCE_START_SQL,
     "tracking_events"),
])
def test_stream_resumes_after_stop(spark, tmp_path, job, sql, table):
    root, folder, chunks = _stage(tmp_path, table)
    work = str(tmp_path / "work")
    pq.write_table(chunks[0], folder / "part-0.parquet")
    first = job(spark, root, work)
    assert_same(spark_rows(first), duckdb_rows(sql, root, TABLES)[1])
    for i in (1, 2):
        pq.write_table(chunks[i], folder / f"part-{i}.parquet")
    resumed = job(spark, root, work)
    cols, want = duckdb_rows(sql, root, TABLES)
    assert resumed.columns == cols
    assert_same(spark_rows(resumed), want)
    again = job(spark, root, work)
    assert_same(spark_rows(again), want)


def _rows(spark, table_dir):
    return {r.k: (r.v, r[jobs.BATCH_COLUMN]) for r in jobs.current_rows(spark, table_dir, ["k"]).collect()}


def test_sink_skips_a_replayed_batch(spark, tmp_path):
    table_dir = str(tmp_path / "sink")
    write = jobs.keyed_sink(spark, table_dir, ["k"])
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    write(spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"), 1)
    # The same batch id again (as after a restart) must not be applied twice.
    write(spark.createDataFrame([("b", 999)], "k string, v int"), 1)
    assert _rows(spark, table_dir) == {"a": (1, 0), "b": (20, 1), "c": (30, 1)}


def test_sink_folds_changes_and_removes_only_what_it_wrote(spark, tmp_path):
    table_dir = str(tmp_path / "sink")
    jobs.keyed_sink(spark, table_dir, ["k"])(spark.createDataFrame([("old", 0), (None, 0)], "k string, v int"), 0)
    write = jobs.keyed_sink(spark, table_dir, ["k"], fold_after=2)
    for batch in range(1, 8):
        write(spark.createDataFrame([("a", batch), (f"b{batch}", batch), (None, batch)], "k string, v int"), batch)
        want = {"old": (0, 0), "a": (batch, batch), None: (batch, batch)} | {f"b{i}": (i, i) for i in range(1, batch + 1)}
        assert _rows(spark, table_dir) == want
    left = sorted(int(name[2:]) for name in os.listdir(table_dir) if name.startswith("v="))
    assert left[0] == 1 and left[1] > 2 and len(left) < 8


def test_a_stream_without_rows_gives_an_empty_table(spark, tmp_path):
    root, folder, chunks = _stage(tmp_path, "tracking_events")
    pq.write_table(chunks[0].slice(0, 0), folder / "part-0.parquet")
    found = jobs.streaming_latest_status_job(spark, root, str(tmp_path / "work"))
    assert found.columns[0] == "request_id" and found.count() == 0
