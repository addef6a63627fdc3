"""Approximate reports stay within their stated error of the exact answer."""

import os

from pyspark.sql import functions as F

from tallyhub.plans import operations, web
from tallyhub.plans.shipments import first_completed_deliveries
from tallyhub.sources.tables import Tables
from tests.conftest import data_root


def test_unique_visitors_within_five_percent(spark):
    s = Tables(spark, os.path.join(data_root(), "sf0.1")).web_sessions(with_hits=False)
    approx = web.approx_daily_unique_visitors(s)
    exact = s.groupBy(F.col("date").alias("shard")).agg(
        F.countDistinct("fullVisitorId").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in approx.join(exact, "shard").collect():
        assert abs(r.approx_visitors - r.exact) <= 0.05 * r.exact
        assert r.sessions == r.n


def _check_ranks(values, n, p, v):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = p * n
    assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_pageview_quantiles_rank_error(spark):
    s = Tables(spark, os.path.join(data_root(), "sf0.01")).web_sessions(with_hits=False)
    q = {r.month: r for r in web.approx_pageview_quantiles(s).collect()}
    data = {}
    for r in s.where(F.col("totals.pageviews").isNotNull()).select(
            F.substring("date", 1, 6).alias("m"), F.col("totals.pageviews").alias("pv")).collect():
        data.setdefault(r.m, []).append(r.pv)
    for m, values in data.items():
        r = q[m]
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_ranks(values, len(values), p, v)


def test_lead_time_quantiles_rank_error(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    ranked = first_completed_deliveries(t.tracking_events(), t.shipment_requests(),
                                        t.shipment_legs())
    q = {r.tier: r for r in operations.approx_lead_time_quantiles(t.shipment_requests(), ranked).collect()}
    data = {}
    for r in operations.delivery_lead_times(t.shipment_requests(), ranked).collect():
        data.setdefault(r.tier, []).append(r.lead_hours)
    for tier, values in data.items():
        r = q[tier]
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_ranks(values, len(values), p, v)
