"""SLA deadlines agree with a direct statement of the bands on random times."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhub.functions import sla

CUTS = [dt.time(h, m, s) for h, m, s in [(9, 0, 0), (10, 30, 0), (11, 0, 0), (15, 59, 0),
                                         (15, 59, 1), (16, 0, 0), (16, 0, 1), (23, 59, 59)]]
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2021, 1, 1), max_value=dt.datetime(2024, 1, 1)),
    st.builds(dt.datetime.combine, st.dates(dt.date(2021, 1, 1), dt.date(2024, 1, 1)),
              st.sampled_from(CUTS)),
    st.none(),
)
tiers = st.sampled_from(["Sameday", "Nextday", "Express", "FM", None])


def at(t, h, m=0):
    return dt.datetime.combine(t.date(), dt.time()) + dt.timedelta(hours=h, minutes=m)


def pickup(t, tier):
    if t is None:
        return None
    if tier == "Sameday":
        if t < at(t, 10, 30):
            return at(t, 11)
        if at(t, 10, 30) <= t <= at(t, 15, 59):
            return at(t, 17)
        if t > at(t, 16):
            return at(t, 24)
    if tier == "Nextday":
        if t < at(t, 16):
            return at(t, 17)
        if t > at(t, 16):
            return at(t, 24)
    return None


def transfer(t, tier):
    if t is None:
        return None
    if tier == "Sameday":
        if t < at(t, 10, 30):
            return at(t, 11)
        if at(t, 10, 30) <= t <= at(t, 15, 59):
            return at(t, 18)
        if t > at(t, 16):
            return at(t, 32)
    if tier == "Nextday":
        if t < at(t, 16):
            return at(t, 18)
        if t > at(t, 16):
            return at(t, 32)
    return None


def from_hub(t):
    if t is None:
        return None
    if t < at(t, 9):
        return at(t, 12)
    if at(t, 9) <= t <= at(t, 15, 59):
        return at(t, 24)
    if t > at(t, 16):
        return at(t, 32)
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(times, tiers), min_size=1, max_size=40))
def test_bands_match_direct_statement(spark, rows):
    df = spark.createDataFrame(rows, "t timestamp_ntz, tier string")
    got = df.select(
        "t", "tier",
        sla.deadline(F.col("t"), F.col("tier"), sla.PICKUP_BANDS).alias("p"),
        sla.deadline(F.col("t"), F.col("tier"), sla.TRANSFER_BANDS).alias("x"),
        sla.deadline(F.col("t"), None, sla.DELIVERY_FROM_HUB_BANDS).alias("h"),
    ).collect()
    for r in got:
        assert r.p == pickup(r.t, r.tier)
        assert r.x == transfer(r.t, r.tier)
        assert r.h == from_hub(r.t)
