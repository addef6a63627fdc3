"""Small made-up visits with worked-out results for the reports on visitors over time."""

import pytest

from tallyhub.plans import visitors
from tallyhub.sources import schemas

DAY = 86400


def session(visitor, start, source="a", transactions=None, revenue=None, date="20170105", hits=()):
    return {"date": date, "fullVisitorId": visitor, "visitId": start, "visitNumber": 1, "visitStartTime": start,
            "channelGrouping": None, "trafficSource": {"source": source, "medium": None},
            "totals": {"visits": 1, "pageviews": 1, "bounces": None, "transactions": transactions,
                       "totalTransactionRevenue": revenue},
            "hits": [{"hitNumber": n, "type": "PAGE", "eCommerceAction": {"action_type": a}, "product": []}
                     for n, a in hits]}


def table(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.WEB_SESSIONS)


def credits(df):
    return {r.source: tuple(r)[1:] for r in df.collect()}


def test_touches_up_to_thirty_days_share_a_purchase(spark):
    t = 400 * DAY
    rows = [session("v", t, "shop", 1, 900), session("v", t - 30 * DAY, "first"), session("v", t - 30 * DAY - 1, "old"),
            session("v", t + 1, "later"), session("w", t - 5, "other visitor"), session("v", t - 30 * DAY, "first")]
    assert credits(visitors.purchase_attribution(table(spark, *rows))) == {
        "shop": (0, 900, 450.0), "first": (900, 0, 450.0)}


def test_purchases_share_touches_and_lose_no_revenue(spark):
    rows = [session("v", k * 7 * DAY, f"s{k % 3}", 1 if k % 2 else None, 100 * k if k % 2 else None) for k in range(40)]
    found = credits(visitors.purchase_attribution(table(spark, *rows)))
    total = sum(100 * k for k in range(1, 40, 2))
    assert [sum(c) for c in zip(*found.values())] == [total, total, pytest.approx(total)]


def test_a_purchase_without_revenue_still_has_a_touch(spark):
    assert credits(visitors.purchase_attribution(table(spark, session("v", 5, None, 2)))) == {None: (0, 0, 0.0)}
    assert credits(visitors.purchase_attribution(table(spark, session("v", 5)))) == {}


def test_steps_count_only_in_order(spark):
    rows = [session("in order", 1, hits=[(9, "6"), (1, "2"), (5, "3"), (2, "0")]),
            session("cart first", 1, hits=[(1, "3"), (2, "2"), (3, "6")]),
            session("same hit number", 1, hits=[(1, "2"), (1, "3")]),
            session("cart twice", 1, hits=[(1, "3"), (2, "2"), (3, "3"), (None, "6")]),
            session("over two visits", 1, hits=[(1, "2")]), session("over two visits", 2, hits=[(2, "3")]),
            session("none", 1, date="20170301")]
    found = {(r.month, r.step): (r.visitors, r.rate_of_first, r.rate_of_previous)
             for r in visitors.ordered_purchase_funnel(table(spark, *rows)).collect()}
    assert found == {
        ("201701", 1): (5, 100.0, None), ("201701", 2): (2, 40.0, 40.0), ("201701", 3): (1, 20.0, 50.0),
        ("201703", 1): (0, None, None), ("201703", 2): (0, None, None), ("201703", 3): (0, None, None)}


def test_only_the_adjacent_period_counts_as_previous(spark):
    rows = [session("v", 1, revenue=100, date="20161231"), session("v", 2, revenue=150, date="20170101"),
            session("v", 3, revenue=300, date="20170401")]
    found = {(r.time_type, r.time): (r.revenue, r.previous_revenue, r.change_pct)
             for r in visitors.revenue_trend_by_source(table(spark, *rows)).collect()}
    assert found == {
        ("WEEK", "201652"): (100, None, None), ("WEEK", "201700"): (150, 100, 50.0), ("WEEK", "201713"): (300, None, None),
        ("MONTH", "201612"): (100, None, None), ("MONTH", "201701"): (150, 100, 50.0),
        ("MONTH", "201704"): (300, None, None), ("QUARTER", "2016Q4"): (100, None, None),
        ("QUARTER", "2017Q1"): (150, 100, 50.0), ("QUARTER", "2017Q2"): (300, 150, 100.0)}


def test_visitors_come_back_in_later_months(spark):
    rows = [session("a", 1, date="20161201"), session("a", 2, date="20170215"), session("b", 1, date="20161230"),
            session("c", 1, date="20170201")]
    found = {tuple(r) for r in visitors.visitor_retention_cohorts(table(spark, *rows)).collect()}
    assert found == {("201612", 0, 2, 2, 1.0), ("201612", 2, 2, 1, 0.5), ("201702", 0, 1, 1, 1.0)}
