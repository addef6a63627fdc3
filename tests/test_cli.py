"""The command-line runner lists jobs and writes a job's result."""

import os

from tallyhub.__main__ import jobs, main
from tests.conftest import data_root


def test_registry_covers_the_report_modules():
    names = set(jobs())
    assert {"monthly_traffic", "shipment_fact_build", "last_status_report", "rank_events",
            "daily_status_snapshot", "streaming_latest_status",
            "purchase_propensity_model"} <= names
    assert len(names) >= 77 and "refresh_fact" in names


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["monthly_traffic", os.path.join(data_root(), "sf0.01"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and {r.month for r in rows} == {"201701", "201702", "201703"}


def test_refresh_fact_writes_a_fact_version(spark, tmp_path):
    fact_dir = str(tmp_path / "fact")
    assert main(["refresh_fact", os.path.join(data_root(), "sf0.001"), "--out", fact_dir]) == 0
    from tallyhub.sources.snapshots import SnapshotTable
    table = SnapshotTable(spark, fact_dir)
    assert table.current_version() == 1 and table.read().count() > 0
