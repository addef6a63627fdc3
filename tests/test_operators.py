"""Operators on hand-made rows: latest per key, upsert, owner chains, ranks, snapshots."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyhub.operators import events as ev
from tallyhub.operators.latest import latest_per_key_keep_null, pick_per_key
from tallyhub.operators.merge import DuplicateKeyError, upsert
from tallyhub.operators.owners import resolve_sender, root_owners
from tallyhub.plans.operations import daily_status_snapshot
from tallyhub.sources import schemas

T0 = dt.datetime(2022, 3, 1, 8, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_pick_per_key_orders_null_lowest_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("a", None, 5), ("a", ts(1), 1), ("a", ts(1), 2), ("b", None, 3), ("b", None, 4),
         (None, ts(0), 6), (None, ts(9), 7)],
        "k string, t timestamp_ntz, id long")
    latest = {r.k: r.id for r in pick_per_key(df, ["k"], ["t", "id"]).collect()}
    earliest = {r.k: r.id for r in pick_per_key(df, ["k"], ["t", "id"], latest=False).collect()}
    assert latest == {"a": 2, "b": 4, None: 7}
    assert earliest == {"a": 5, "b": 3, None: 6}


@pytest.mark.parametrize("row_id", [None, ["id"]])
def test_latest_keep_null_keeps_every_null_key_row(spark, row_id):
    df = spark.createDataFrame(
        [("x", 1), ("x", 3), ("x", 2), (None, 4), (None, 5), ("y", 6)], "k string, id long")
    out = latest_per_key_keep_null(df, "k", ["id"], rank_col="rn", row_id=row_id)
    got = {(r.k, r.id, r.rn) for r in out.collect()}
    assert got == {("x", 3, 1), ("y", 6, 1), (None, 4, None), (None, 5, None)}


def test_upsert_cases(spark):
    target = spark.createDataFrame(
        [("k1", 1, "old"), ("k2", 2, "keep"), ("k3", 3, "x"), (None, 9, "null-old")],
        "key string, v int, note string")
    source = spark.createDataFrame(
        [("k1", 10, "new"), ("k3", 30, None), ("k4", 40, "insert"), (None, 99, "null-new")],
        "key string, v int, note string")
    got = [tuple(r) for r in upsert(target, source, "key").collect()]
    assert len(got) == 6 and set(got) == {
        ("k1", 10, "new"), ("k2", 2, "keep"), ("k3", 30, None), ("k4", 40, "insert"),
        (None, 9, "null-old"), (None, 99, "null-new")}


def test_upsert_is_idempotent_for_keyed_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int")
    source = spark.createDataFrame([("b", 3), ("c", 4)], "key string, v int")
    once = upsert(target, source, "key")
    twice = upsert(once, source, "key")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_rejects_repeated_source_keys(spark):
    source = spark.createDataFrame([("a", 1), ("a", 2)], "key string, v int")
    with pytest.raises(DuplicateKeyError):
        upsert(None, source, "key")


def _users(spark, rows):
    return spark.createDataFrame(
        [(i, o, f"user {i}", "sender", None, None) for i, o in rows], schemas.APP_USERS)


def test_root_owners_chains_loops_and_dangling_owners(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9),
            (10, 4)]
    got = {r.user_id: (r.root_id, r.depth) for r in root_owners(_users(spark, rows)).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 10: (1, 4), 5: (5, 0),
                   6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None)}


def test_root_owners_long_chain_matches_walk(spark):
    rng = random.Random(7)
    n = 300
    owner = {i: (rng.randrange(1, i) if i > 1 and rng.random() < 0.9 else None)
             for i in range(1, n + 1)}
    got = {r.user_id: (r.root_id, r.depth) for r in
           root_owners(_users(spark, list(owner.items()))).collect()}
    for u in owner:
        cur, d = u, 0
        while owner[cur] is not None:
            cur, d = owner[cur], d + 1
        assert got[u] == (cur, d)


def test_resolve_sender_one_level(spark):
    users = _users(spark, [(1, None), (2, 1), (3, 2), (4, None)])
    users = users.withColumn("Name", F.when(F.col("Id") == 4, None).otherwise(F.col("Name")))
    groups = spark.createDataFrame(
        [(10, 3, "p", "group name", "0", None, T0), (11, 1, "p", "g11", "0", None, T0),
         (12, 77, "p", "g12", "0", None, T0), (13, None, "p", "g13", "0", None, T0)],
        schemas.REQUEST_GROUPS)
    got = {r.group_id: (r.sender_id, r.sender_name) for r in resolve_sender(groups, users).collect()}
    assert got == {10: (2, "user 2"), 11: (1, "g11"), 12: (77, "g12"), 13: (None, "g13")}


def _events(spark, rows):
    """rows: (id, leg, request, created, modified, status, state, note)."""
    full = [(i, leg, req, None, None, 1, 0, c, m, s, st, note, None, None)
            for i, leg, req, c, m, s, st, note in rows]
    return spark.createDataFrame(full, schemas.TRACKING_EVENTS)


@pytest.mark.parametrize("ranking", [ev.ranked_events, ev.ranked_coded_events])
def test_ranking_keeps_its_partitions_apart(spark, ranking):
    events = spark.range(500).select(
        F.col("id").alias("Id"), (F.col("id") % 100).alias("ShipmentRequestId"), F.lit(None).cast("long").alias("ShipmentId"),
        F.lit("New").alias("Status"), F.lit(None).cast("string").alias("State"),
        F.lit(dt.datetime(2023, 1, 1)).alias("CreatedTime"), F.lit(dt.datetime(2023, 1, 1)).alias("ModifiedTime"))
    requests = spark.range(100).select(F.col("id").alias("Id"), F.concat(F.lit("R"), "id").alias("OrderCode"))
    legs = spark.range(0).select(F.col("id").alias("Id"), F.lit("x").alias("OrderCode"), F.lit("x").alias("ShipmentType"))
    ranked = ranking(events, requests, legs).select("rn_modified_desc", "rn_status", F.spark_partition_id().alias("part"))
    rows = ranked.collect()
    assert len(rows) == 500 and {r.rn_modified_desc for r in rows} == {1, 2, 3, 4, 5}
    assert len({r.part for r in rows}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ranked_events_ties_nulls_and_replays(spark):
    rows = [
        (1, 100, 10, ts(0), ts(5), "SendUnsuccessful", None, None),
        (2, 100, 10, ts(1), ts(5), "sendunsuccessful ", None, None),   # tie on time: Id decides
        (2, 100, 10, ts(1), ts(5), "sendunsuccessful ", None, None),   # replayed copy
        (3, 100, 10, ts(2), None, "SendUnsuccessful", None, None),      # NULL time ranks lowest
        (4, 100, 10, ts(3), ts(6), "Returned", "ToReturn", None),
        (5, 100, 10, ts(4), ts(7), "handing_over", None, None),
        (6, None, None, ts(4), ts(7), "Canceled", None, None),          # no order code
    ]
    requests = spark.createDataFrame(
        [(10,) + (None,) * 23 + ("ORD1",) + (None,) * 18], schemas.SHIPMENT_REQUESTS)
    legs = spark.createDataFrame(
        [(100, 10, None, 1, T0, T0, "ORD1", None, "Delivery", "Completed", None, None, None,
          None)], schemas.SHIPMENT_LEGS)
    out = {r.Id: r for r in ev.ranked_events(_events(spark, rows), requests, legs).collect()}
    assert len(out) == 6
    assert [out[i].rn_modified for i in (3, 1, 2)] == [1, 2, 3]
    assert [out[i].rn_modified_desc for i in (2, 1, 3)] == [1, 2, 3]
    assert out[5].rn_status == 1 and out[1].rn_status == 5
    assert out[6].order_code is None and out[6].rn_status is None
    assert out[1].lead_created_time == ts(1) and out[5].lead_created_time is None
    assert out[3].confirmed_return_time is None and out[5].confirmed_return_time == ts(3)


def test_hub_handovers_segments_and_hubs(spark):
    rows = [
        (1, 100, 10, ts(0), ts(0), "handing_over", None, None),
        (2, 100, 10, ts(1), ts(1), "handed_over", None, "Kho sc Bình Tân"),
        (3, 100, 10, ts(2), ts(2), "SendUnsuccessful", None, None),
        (4, 100, 10, ts(3), ts(3), "handed_over", None, "Kho quận 1"),
        (5, 100, 10, ts(4), ts(4), "Returned", None, None),
        (6, 100, 10, ts(5), ts(5), "handed_over", None, None),
    ]
    out = {r.event_id: r for r in ev.hub_handovers(_events(spark, rows)).collect()}
    assert set(out) == {1, 2, 4, 6}
    assert (out[1].is_sc_hub, out[2].is_sc_hub, out[4].is_sc_hub, out[6].is_sc_hub) == \
        (None, ev.SC_HUB, ev.LOCAL_HUB, None)
    assert [out[i].segment for i in (1, 2, 4, 6)] == [ev.SEGMENT_HANDING_OVER] * 2 + \
        [ev.SEGMENT_FAIL_RETURN] * 2
    assert [out[i].rn_handing_over for i in (1, 2, 4, 6)] == [1, 2, 1, 2]
    assert out[4].lead_created_time == ts(4) and out[6].lead_created_time is None
    assert out[4].min_created_time_by_sm is None and out[6].min_created_time_by_sm == ts(4)


def test_daily_status_snapshot_matches_brute_force(spark):
    rng = random.Random(3)
    statuses = ["New", "Active", "pickuped ", "Completed", "Returned"]
    rows, eid = [], 0
    start = dt.datetime(2021, 12, 28)
    for req in range(40):
        t = start + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        for _ in range(rng.randrange(1, 6)):
            eid += 1
            t += dt.timedelta(hours=rng.choice([0, 1, 5, 30, 80]))
            rows.append((eid, None, req, t, t, rng.choice(statuses), None, None))
    rows.append(rows[3])  # a replayed event
    d0, d1 = dt.date(2022, 1, 1), dt.date(2022, 2, 10)
    got = {(r.day, r.status_key): r.requests for r in
           daily_status_snapshot(_events(spark, rows), d0, d1).collect()}
    want = {}
    day = d0
    while day <= d1:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        latest = {}
        for r in rows:
            if r[3] < end and (r[2] not in latest or (r[3], r[0]) > latest[r[2]][0]):
                latest[r[2]] = ((r[3], r[0]), r[5].rstrip().lower())
        for _, s in latest.values():
            want[(day, s)] = want.get((day, s), 0) + 1
        day += dt.timedelta(days=1)
    assert got == want
