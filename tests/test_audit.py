"""Rows at fault are set aside with the name of the check. All rows are made up."""

import datetime as dt
import json

from tallyhub.plans import audit

T = dt.datetime(2023, 1, 1)


def test_rows_at_fault_are_kept(spark, tmp_path):
    groups = spark.createDataFrame([(1,)], "Id long")
    requests = spark.createDataFrame(
        [(10, 1, "A", None, T), (11, 1, "A", 2, T), (12, 9, None, 1, T), (13, 1, "B", 1, T)],
        "Id long, GroupShipmentId long, OrderCode string, DataStatus int, CreatedTime timestamp_ntz")
    legs = spark.createDataFrame(
        [(20, 10, None, T), (21, 11, 2, T), (22, 11, None, T), (23, 13, 1, T - dt.timedelta(1)), (24, 99, 1, T)],
        "Id long, ShipmentRequestId long, DataStatus int, CreatedTime timestamp_ntz")
    riders = spark.createDataFrame(
        [(5, 1, 1), (5, 2, 1), (6, 1, 1), (6, 1, 1), (6, 2, 0), (7, 1, None)],
        "GroupShipmentId long, UserId long, IsSelected int")
    events = spark.createDataFrame([(30, 20, T), (31, 77, T), (31, 77, T), (32, None, T)],
                                   "Id long, ShipmentId long, CreatedTime timestamp_ntz")
    verdicts = audit.judge_tables(groups, requests, legs, riders, events)
    found = {r.check_name: (r.checked, r.violations)
             for r in audit.source_data_audit(spark, verdicts, str(tmp_path / "a")).collect()}
    assert found == {
        "request_without_group": (4, 1), "shared_order_code": (3, 2), "leg_without_request": (5, 1),
        "leg_before_request": (4, 1), "live_leg_of_deleted_request": (2, 1), "event_without_leg": (2, 1),
        "several_selected_riders": (3, 1)}
    aside = spark.read.parquet(str(tmp_path / "a/quarantine")).collect()
    assert {(r.check_name, r.row_id) for r in aside} == {
        ("request_without_group", 12), ("shared_order_code", 10), ("shared_order_code", 11),
        ("leg_without_request", 24), ("leg_before_request", 23), ("live_leg_of_deleted_request", 22),
        ("event_without_leg", 31), ("several_selected_riders", 5)}
    assert json.loads(next(r.row for r in aside if r.row_id == 12))["GroupShipmentId"] == 9


def test_empty_tables_still_name_every_check(spark, tmp_path):
    empty = [spark.createDataFrame([], schema) for schema in (
        "Id long", "Id long, GroupShipmentId long, OrderCode string, DataStatus int, CreatedTime timestamp_ntz",
        "Id long, ShipmentRequestId long, DataStatus int, CreatedTime timestamp_ntz",
        "GroupShipmentId long, UserId long, IsSelected int", "Id long, ShipmentId long, CreatedTime timestamp_ntz")]
    found = audit.source_data_audit(spark, audit.judge_tables(*empty), str(tmp_path / "b")).collect()
    assert {tuple(r) for r in found} == {(name, 0, 0) for name in audit.CHECKS}
