"""Results do not depend on how the input is split into partitions."""

import os

import pytest

from tallyhub.operators import events as ev
from tallyhub.plans import operations, shipments as sh, web
from tallyhub.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_root


def _tables(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


CASES = {
    "ranked_events": lambda t, e, r, l: ev.ranked_events(e, r, l),
    "hub_handovers": lambda t, e, r, l: ev.hub_handovers(e),
    "fact_spine_dedup": lambda t, e, r, l: sh.fact_spine_dedup(r, l),
    "latest_leg_per_order": lambda t, e, r, l: sh.latest_leg_per_order(l),
    "daily_status_snapshot": lambda t, e, r, l: operations.daily_status_snapshot(e),
    "order_timeline": lambda t, e, r, l: operations.order_timeline(e),
    "co_purchase_pairs": lambda t, e, r, l: web.co_purchase_pairs(t.web_sessions()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_under_other_partitionings(spark, name):
    t = _tables(spark)
    base = spark_rows(CASES[name](t, t.tracking_events(), t.shipment_requests(),
                                  t.shipment_legs()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        split = spark_rows(CASES[name](t, t.tracking_events().repartition(13),
                                       t.shipment_requests().repartition(5),
                                       t.shipment_legs().repartition(7)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert split == base
