"""Physical plans: filters reach the scan, columns are pruned, no slow paths."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tallyhub.operators.events import request_windows, with_keys, with_order_codes
from tallyhub.plans import fact, last_status, operations, shipment_jobs, web
from tallyhub.sources.tables import Tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_shard_range_is_pushed_into_the_scan(spark, root):
    plan = _plan(web.monthly_traffic_job(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,20170101\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(date,20170331\)", plan)
    read = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert read.startswith("struct<date:string,totals:struct<visits:bigint")
    assert "hits" not in read and "channelGrouping" not in read and "bounces" not in read


JOBS = [
    web.monthly_traffic_job, web.product_funnel_job, web.co_purchase_pairs_job,
    web.top_products_by_month_job, shipment_jobs.rank_events_job, shipment_jobs.hub_handovers_job,
    shipment_jobs.fact_spine_dedup_job, operations.daily_status_snapshot_job,
    operations.order_timeline_job, last_status.last_status_report_job,
    fact.shipment_fact_build_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert slow not in plan, slow


def test_fact_reads_each_source_a_bounded_number_of_times(spark, root):
    plan = _plan(fact.shipment_fact_build_job(spark, root))
    scans = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*?/(\w+)\.parquet", plan)
    assert scans.count("tracking_events") <= 5
    assert len(re.findall(r"Exchange hashpartitioning\(", plan)) <= 14
    assert plan.count("Window [") <= 11


def test_fact_moves_wide_rows_once_and_shares_the_log(spark, root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.debug.maxToStringFields": "1000"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = fact.shipment_fact_build_job(spark, root)._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        moved = re.findall(r"\n\(\d+\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", query.explainString(mode))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len([columns for columns in moved if "ReceiverRawAddress" in columns]) == 1
    # By leg, by request (for the ranks and the hub times) and by order code.
    assert len([columns for columns in moved if re.search(r"\bNote#", columns)]) == 3


def test_order_ranks_and_milestones_share_one_shuffle(spark, root):
    plan = _plan(shipment_jobs.delivery_attempt_times_job(spark, root))
    assert plan.count("hashpartitioning(order_code") == 1
    assert plan.count("Window [") <= 2
    top = plan[:plan.index("Window [")]
    assert "Exchange" not in top


def test_nested_reads_are_narrow(spark, root):
    plan = _plan(web.cart_abandonment_by_month_job(spark, root))
    read = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert read == "struct<date:string,hits:array<struct<eCommerceAction:struct<action_type:string>>>>"
    plan = _plan(web.also_bought_job(spark, root))
    read = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "productPrice" not in read and "hitNumber" not in read and "totals" not in read


def test_keyed_picks_combine_before_the_shuffle(spark, root):
    plan = _plan(shipment_jobs.latest_leg_per_order_job(spark, root))
    partial = plan.index("partial_max_by")
    exchange = plan.index("Exchange hashpartitioning")
    # The partial aggregate sits below (prints after) the shuffle it feeds.
    assert partial > exchange


def test_null_keys_get_partitions_of_their_own(spark, root):
    plan = _plan(shipment_jobs.rank_events_job(spark, root))
    assert re.search(r"Exchange hashpartitioning\(order_code#\d+, __part_order_code#\d+", plan)
    assert re.search(r"hashpartitioning\(__request#\d+L?, __no_request#\d+", plan)


def test_events_without_a_request_spread_when_tables_are_not_broadcast(spark, root):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        t = Tables(spark, root)
        coded = with_order_codes(with_keys(t.tracking_events()), t.shipment_requests(), t.shipment_legs())
        windowed = request_windows(coded)
        plan = _plan(windowed)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan[plan.index("Window ["):plan.index("SortMergeJoin")]
        tasks = windowed.where("ShipmentRequestId is null").select(F.spark_partition_id()).distinct()
        assert tasks.count() > 4
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
