"""Web reports on hand-made sessions with odd rows, and laws between reports."""

import os

from pyspark.sql import functions as F

from tallyhub.plans import web
from tallyhub.sources import schemas
from tallyhub.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_root


def hit(action, products=()):
    return (1, "PAGE", (action,), list(products) if products is not None else None)


def prod(sku, name, qty=None, rev=None):
    return (sku, name, None, qty, rev, None)


def session(date, visitor, source, visits=1, pageviews=None, bounces=None, tx=None, revenue=None,
            hits=()):
    return (date, visitor, 1, 1, 1, "Organic", (visits, pageviews, bounces, tx, revenue),
            (source, "organic"), list(hits) if hits is not None else None)


ANCHOR = "Harbor Men's Vintage Henley"


def sessions(spark):
    rows = [
        # a bouncing visit from a lower-case source, and the same source with a trailing space
        session("20170702", "v1", "searchly", pageviews=1, bounces=1),
        session("20170703", "v2", "searchly ", pageviews=3),
        # a visitor who bought the anchor twice and two other products
        session("20170705", "v3", "Searchly", pageviews=12, tx=2, revenue=5_000_000, hits=[
            hit("6", [prod("A", ANCHOR, 1, 10), prod("B", "Tote", 2, 20)]),
            hit("6", [prod("A", ANCHOR, 3, 30), prod("C", "Mug", None, 5)]),
        ]),
        # the same session row appearing twice
        session("20170706", "v4", None, pageviews=4, tx=1, revenue=1_000_000, hits=[
            hit("6", [prod("B", "Tote", 1, 20), prod(None, None, 7, 70)])]),
        session("20170706", "v4", None, pageviews=4, tx=1, revenue=1_000_000, hits=[
            hit("6", [prod("B", "Tote", 1, 20), prod(None, None, 7, 70)])]),
        # anchor only viewed, not bought; transactions 0 is neither side
        session("20170707", "v5", "(direct)", pageviews=2, tx=0, hits=[
            hit("2", [prod("A", ANCHOR)]), hit("3", [prod("A", ANCHOR)]), hit("3", [])]),
        # empty hit list and a hit without products
        session("20170708", "v6", "(direct)", pageviews=None, hits=[]),
        session("20170709", "v7", "(direct)", pageviews=5, hits=[hit("2", None)]),
        # a purchase buyer of the anchor in a session outside the range
        session("20170801", "v8", "(direct)", pageviews=5, tx=1, hits=[
            hit("6", [prod("A", ANCHOR, 1, 10), prod("D", "Cap", 1, 10)])]),
    ]
    return spark.createDataFrame(rows, schemas.WEB_SESSIONS)


def test_bounce_rate_groups_sources_exactly(spark):
    got = {r.source: tuple(r)[1:] for r in web.bounce_rate_by_source(sessions(spark)).collect()}
    assert got["searchly"] == (1, 1, 100.0)
    assert got["searchly "] == (1, None, None)
    assert got["Searchly"] == (1, None, None)
    assert got[None] == (2, None, None)


def test_also_bought_counts_every_purchase_line_of_buyers(spark):
    got = {r.other_purchased_products: r.quantity
           for r in web.also_bought(sessions(spark), anchor=ANCHOR).collect()}
    assert got == {"Tote": 2, "Mug": None}


def test_pageviews_sides(spark):
    rows = web.pageviews_by_purchaser_type(sessions(spark), "20170701", "20170731").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.avg_pageviews_purchase == (12 + 4 + 4) / 2
    assert r.avg_pageviews_nonpurchase == (1 + 3 + 5) / 4


def test_cart_abandonment(spark):
    r = web.cart_abandonment_by_month(sessions(spark)).collect()
    assert [(x.month, x.carting_sessions, x.abandoned_sessions) for x in r] == [("201707", 1, 1)]


def test_session_table_counts(spark):
    got = {(r.full_visitor_id, r.shard): (r.hit_count, r.product_count)
           for r in web.session_shard_table(sessions(spark)).collect()}
    assert got[("v3", "20170705")] == (2, 4)
    assert got[("v6", "20170708")] == (0, 0)
    assert got[("v7", "20170709")] == (1, 0)


def test_co_purchase_rows_of_an_anchor_reproduce_also_bought(spark):
    s = Tables(spark, os.path.join(data_root(), "sf0.01")).web_sessions()
    pairs = web.co_purchase_pairs(s)
    for anchor in [r.product_name for r in pairs.select("product_name").distinct().limit(5).collect()]:
        want = {r.other_purchased_products: r.quantity for r in web.also_bought(s, anchor).collect()}
        got = {r.other_product_name: r.quantity
               for r in pairs.where(F.col("product_name") == anchor).collect()}
        assert got == want, anchor


def test_co_purchase_salting_does_not_change_the_result(spark):
    s = Tables(spark, os.path.join(data_root(), "sf0.01")).web_sessions()
    plain = web.co_purchase_pairs(s, hot_visitor_products=10 ** 9).collect()
    salted = web.co_purchase_pairs(s, hot_visitor_products=2).collect()
    finest = web.co_purchase_pairs(s, hot_visitor_products=1).collect()
    assert rows_of(plain) == rows_of(finest)
    assert rows_of(plain) == rows_of(salted)


def test_funnel_by_source_sums_to_product_funnel(spark):
    s = Tables(spark, os.path.join(data_root(), "sf0.01")).web_sessions()
    total = {r.month: (r.num_product_view, r.num_addtocart, r.num_purchase)
             for r in web.product_funnel(s).collect()}
    per = (web.funnel_by_source(s).groupBy("month")
           .agg(F.sum("num_product_view"), F.sum("num_addtocart"), F.sum("num_purchase")))
    summed = {r[0]: tuple(r[1:]) for r in per.collect()}
    for month, counts in total.items():
        assert summed[month] == counts
