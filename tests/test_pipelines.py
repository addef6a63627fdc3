"""The last-status report and the shipment fact: shape, keys and refresh behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from tallyhub.plans import fact, last_status, shipment_jobs
from tallyhub.sources.snapshots import SnapshotTable
from tallyhub.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def fresh_fact(spark, root):
    df = fact.shipment_fact_build_job(spark, root).cache()
    yield df
    df.unpersist(blocking=True)


def test_last_status_report_shape(spark, root):
    report = last_status.last_status_report_job(spark, root)
    assert report.columns == last_status.REPORT_COLUMNS and len(report.columns) == 50
    spine = shipment_jobs.last_status_spine_job(spark, root)
    assert report.count() == spine.count()
    assert report.where(~F.col("row_no").eqNullSafe(1) & F.col("row_no").isNotNull()).count() == 0
    labels = {r.status for r in report.select("status").distinct().collect()}
    assert None not in labels


def test_fact_has_one_row_per_order_code(spark, root, fresh_fact):
    assert fresh_fact.columns == fact.FACT_COLUMNS and len(fresh_fact.columns) == 92
    n = fresh_fact.count()
    assert fresh_fact.select("ma_package_").distinct().count() == n
    assert n == shipment_jobs.fact_spine_dedup_job(spark, root).count()


def test_coverage_names_exactly_the_requests_of_the_fact(spark, root, fresh_fact):
    outcomes = fact.shipment_fact_coverage_job(spark, root).cache()
    assert outcomes.count() == Tables(spark, root).shipment_requests().count()
    shown = {r.request_id for r in outcomes.where("outcome = 'in_fact'").collect()}
    assert shown == {r.shipmentrequestid for r in fresh_fact.select("shipmentrequestid").collect()}
    assert {"shared_customer_code", "legs_deleted"} < {r.outcome for r in outcomes.select("outcome").distinct().collect()}
    outcomes.unpersist()


def test_fact_rows_agree_with_building_blocks(spark, root, fresh_fact):
    # Milestones attach through the request's own order code; a code that only
    # the leg carries gets none.
    progress = {r.order_code: r.updated_status
                for r in shipment_jobs.delivery_progress_job(spark, root).collect()}
    request_codes = {r.Id for r in Tables(spark, root).shipment_requests()
                     .where(F.col("OrderCode").isNotNull()).select("Id").collect()}
    checked = 0
    for r in fresh_fact.select("ma_package_", "updated_status", "shipmentrequestid").collect():
        if r.shipmentrequestid in request_codes and r.ma_package_ in progress:
            assert r.updated_status == progress[r.ma_package_]
            checked += 1
    assert checked > 0


def test_refresh_initial_load_rerun_and_stop(spark, root, fresh_fact, tmp_path):
    fact_dir = str(tmp_path / "fact")
    first = fact.refresh_fact(spark, fresh_fact, fact_dir)
    keyed = first.where(F.col("ma_package_").isNotNull())
    again = fact.refresh_fact(spark, fresh_fact, fact_dir).where(F.col("ma_package_").isNotNull())
    assert rows_of(keyed.collect()) == rows_of(again.collect())
    table = SnapshotTable(spark, fact_dir)
    assert table.current_version() == 2


def test_rerun_after_a_stop_merges_the_finished_build(spark, tmp_path):
    fact_dir = str(tmp_path / "fact")
    rows = spark.createDataFrame([("A", 1), (None, 2)], "ma_package_ string, n int")
    fact.stored_build(spark, rows, fact_dir, "monday")  # the refresh stops here
    later = spark.createDataFrame([("A", 3), ("B", 4)], "ma_package_ string, n int")
    again = fact.refresh_fact(spark, later, fact_dir, run_id="monday")
    assert {tuple(r) for r in again.collect()} == {("A", 1), (None, 2)}
    following = fact.refresh_fact(spark, later, fact_dir, run_id="tuesday")
    assert {tuple(r) for r in following.collect()} == {("A", 3), ("B", 4), (None, 2)}


def test_refresh_merges_into_an_earlier_snapshot(spark, root, fresh_fact, tmp_path):
    import datetime as dt
    t = Tables(spark, root)
    fact_dir = str(tmp_path / "fact")
    earlier = fact.shipment_fact_from_tables(t, as_of=dt.datetime(2023, 1, 1))
    before = fact.refresh_fact(spark, earlier, fact_dir)
    merged = fact.refresh_fact(spark, fresh_fact, fact_dir)
    fresh_keys = {r[0] for r in fresh_fact.select("ma_package_").collect() if r[0] is not None}
    old_keys = {r[0] for r in before.select("ma_package_").collect() if r[0] is not None}
    merged_rows = merged.where(F.col("ma_package_").isNotNull()).collect()
    assert {r.ma_package_ for r in merged_rows} == fresh_keys | old_keys
    assert len(merged_rows) == len(fresh_keys | old_keys)
    fresh_by_key = {r.ma_package_: tuple(r) for r in fresh_fact.collect()}
    for r in merged_rows:
        if r.ma_package_ in fresh_by_key:
            assert tuple(r) == fresh_by_key[r.ma_package_]


def test_sla_breach_summary_matches_fact_rows(spark, fresh_fact):
    got = {(r.month, r.tier): r for r in fact.sla_breach_summary(fresh_fact).collect()}
    want = {}
    for r in fresh_fact.collect():
        key = (r.partner_request_datetime.strftime("%Y-%m"), r.service_express)
        w = want.setdefault(key, {"orders": 0})
        w["orders"] += 1
        for name, actual, due in fact.SLA_MILESTONES:
            a, d = r[actual], r[due]
            if a is not None and d is not None:
                w[f"{name}_measured"] = w.get(f"{name}_measured", 0) + 1
                w[f"{name}_late"] = w.get(f"{name}_late", 0) + (a > d)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.orders == w["orders"]
        for name, _, _ in fact.SLA_MILESTONES:
            assert g[f"{name}_measured"] == w.get(f"{name}_measured", 0)
            assert g[f"{name}_late"] == w.get(f"{name}_late", 0)


def _by(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_fact_columns_agree_with_verified_building_blocks(spark, root, fresh_fact):
    t = Tables(spark, root)
    rows = fresh_fact.collect()
    coded = {r.Id for r in t.shipment_requests().where(F.col("OrderCode").isNotNull())
             .select("Id").collect()}
    delivered = _by(shipment_jobs.first_completed_delivery_job(spark, root).collect(),
                    "order_code", "delivered_time")
    picked = _by(shipment_jobs.pickup_milestones_job(spark, root).collect(),
                 "order_code", "picked_up_time")
    carrier = {r.order_code: r for r in
               shipment_jobs.carrier_milestones_since_start_job(spark, root).collect()}
    status3 = _by(shipment_jobs.latest_carrier_status_job(spark, root).collect(),
                  "order_code", "status_3pl")
    pickup_due = _by(shipment_jobs.expected_pickup_time_job(spark, root).collect(),
                     "request_id", "expected_pickup_time")
    hub = _by(shipment_jobs.expected_delivery_time_from_hub_job(spark, root).collect(),
              "request_id", "expected_delivery_time")
    checked = 0
    for r in rows:
        assert r.expected_pickup_time == pickup_due[r.shipmentrequestid]
        assert r.expected_delivery_time == hub.get(r.shipmentrequestid)
        if r.shipmentrequestid not in coded:
            continue
        code = r.ma_package_
        assert r.delivered_datetime == delivered.get(code)
        assert r.Picked_up_datetime == picked.get(code)
        c = carrier.get(code)
        assert r.assign_datetime_3pl == (c.assign_time if c else None)
        assert r.returned_datetime_3pl == (c.return_time if c else None)
        assert r.status_3pl == status3.get(code)
        checked += 1
    assert checked > 1000


def test_last_status_columns_agree_with_verified_building_blocks(spark, root):
    report = last_status.last_status_report_job(spark, root).collect()
    miles = {r.leg_id: r for r in shipment_jobs.last_status_milestones_job(spark, root).collect()}
    transit = _by(shipment_jobs.in_transit_flag_job(spark, root).collect(),
                  "request_id", "is_on_transit")
    carrier = {r.order_code: r for r in
               shipment_jobs.carrier_milestones_recent_job(spark, root).collect()}
    spine = {(r.request_id, r.leg_id): r for r in
             shipment_jobs.last_status_spine_job(spark, root).collect()}
    t = Tables(spark, root)
    req_of_code = {r.OrderCode: r.Id for r in t.shipment_requests().select("Id", "OrderCode")
                   .collect()}
    for r in report:
        req = req_of_code.get(r.order_code) if r.order_code is not None else None
        if r.leg_id is not None:
            m = miles[r.leg_id]
            assert (r.complete_datetime, r.return_datetime, r.picked_up_datetime) == \
                (m.complete_datetime, m.return_datetime, m.picked_up_datetime)
        if req is not None:
            assert r.is_on_transit == transit[req]
            assert (req, r.leg_id) in spine
        c = carrier.get(r.order_code)
        assert r.carrier_assign_datetime == (c.assign_time if c else None)
        assert r.is_3pl == (1 if c and c.assign_time else None)


def test_cancel_times_can_match_on_the_request(spark, root):
    t = Tables(spark, root)
    by_request = fact.shipment_fact_from_tables(t, cancel_by_request=True)
    canceled = {r.Id for r in t.tracking_events().where(F.lower(F.rtrim("Status")) == "canceled")
                .select(F.col("ShipmentRequestId").alias("Id")).collect()}
    rows = by_request.select("shipmentrequestid", "Canceled_datetime").collect()
    with_time = {r.shipmentrequestid for r in rows if r.Canceled_datetime is not None}
    assert with_time and with_time <= canceled
