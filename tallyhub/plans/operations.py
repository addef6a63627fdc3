"""Operational reports over the tracking log and the request tables.

Daily status snapshots, aging orders, sender and rider league tables, SLA
compliance, carrier shares, COD, return rates and lead times, plus the
incrementally maintained latest-status table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhub.functions.dates import hours_between, year_month
from tallyhub.functions.tiers import carrier_name, service_tier
from tallyhub.operators import events as ev
from tallyhub.operators.latest import pick_per_key
from tallyhub.operators.merge import upsert
from tallyhub.operators.owners import resolve_sender
from tallyhub.plans import shipments as sh
from tallyhub.sources.sinks import checkpoint, run_dir
from tallyhub.sources.snapshots import SnapshotTable
from tallyhub.sources.tables import Tables, norm_key

FINAL_STATUSES = ("completed", "returned", "canceled")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def fact_spine_requests(requests: DataFrame, legs: DataFrame,
                        start: dt.datetime = sh.FACT_START,
                        excluded_partners: tuple[int, ...] = sh.EXCLUDED_PARTNERS) -> DataFrame:
    """Requests of the fact spine, once each.

    A filtered request belongs to the spine unless it has legs and all of them
    are deleted. Legs are reduced to one flag per request before the join.
    """
    req = requests.where(
        (F.col("CreatedTime") >= sh.ts(start))
        & ~F.col("PartnerId").isin(*excluded_partners)
        & sh.live()
        & (norm_key("Status") != "wrongrequest")
    )
    leg_flags = legs.groupBy(F.col("ShipmentRequestId").alias("__rid")).agg(
        F.max(sh.live()).alias("__has_live"))
    return req.join(leg_flags, F.col("Id") == F.col("__rid"), "left") \
              .where(F.col("__has_live").isNull() | F.col("__has_live")) \
              .drop("__rid", "__has_live")


# ---------------------------------------------------------------------------
# Status over time
# ---------------------------------------------------------------------------

def daily_status_snapshot(events: DataFrame, start: dt.date = dt.date(2022, 1, 1),
                          end: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Requests per latest status at the end of every day in ``[start, end]``.

    No day-by-request grid is built. Each request's log is cut into intervals
    over which its latest status holds (one per day with events), each
    interval becomes a +1 and a -1 on the status's day line, and a running sum
    per status turns those changes into counts. Only then are the (at most
    days x statuses) counts spread over the days between changes.
    """
    d0, d1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    e = ev.with_keys(events.where(F.col("ShipmentRequestId").isNotNull()))
    per_day = (
        e.groupBy("ShipmentRequestId", F.to_date("CreatedTime").alias("day"))
        .agg(F.max_by("status_key", F.struct("CreatedTime", "Id")).alias("status_key"))
    )
    nxt = F.lead("day").over(W.partitionBy("ShipmentRequestId").orderBy("day"))
    spans = (
        per_day.withColumn("until", F.date_sub(nxt, 1))
        .select("status_key",
                F.greatest(F.col("day"), d0).alias("s"),
                F.least(F.coalesce(F.col("until"), d1), d1).alias("e"))
        .where(F.col("s") <= F.col("e"))
    )
    deltas = (
        spans.select("status_key", F.explode(F.array(
            F.struct(F.col("s").alias("day"), F.lit(1).alias("d")),
            F.struct(F.date_add(F.col("e"), 1).alias("day"), F.lit(-1).alias("d")),
        )).alias("x"))
        .select("status_key", "x.day", "x.d")
        .groupBy("status_key", "day").agg(F.sum("d").alias("d"))
    )
    line = W.partitionBy("status_key").orderBy("day")
    levels = (
        deltas.withColumn("requests", F.sum("d").over(line.rowsBetween(W.unboundedPreceding, 0)))
        .withColumn("next_change", F.lead("day").over(line))
        .where((F.col("requests") > 0) & (F.col("day") <= d1))
    )
    return levels.select(
        F.explode(F.sequence(F.col("day"),
                             F.least(F.coalesce(F.date_sub("next_change", 1), d1), d1)))
        .alias("day"),
        "status_key",
        F.col("requests").cast("bigint").alias("requests"),
    )


def aging_open_orders(events: DataFrame, requests: DataFrame,
                      as_of: dt.datetime = dt.datetime(2023, 7, 1), min_days: int = 3) -> DataFrame:
    """Requests whose latest event is not final and is at least ``min_days`` old."""
    latest = (
        events.where(F.col("CreatedTime") <= sh.ts(as_of))
        .groupBy(F.col("ShipmentRequestId").alias("request_id"))
        .agg(F.max_by(F.struct(norm_key("Status").alias("status_key"),
                               F.col("CreatedTime").alias("last_time")),
                      F.struct("CreatedTime", "Id")).alias("e"))
    )
    req = requests.select(F.col("Id").alias("__rid"), F.col("OrderCode").alias("order_code"))
    age = F.timestamp_diff("DAY", F.col("e.last_time"), sh.ts(as_of))
    return (
        latest.join(req, F.col("request_id") == F.col("__rid"), "inner")
        .select("request_id", "order_code", F.col("e.status_key").alias("status_key"),
                F.col("e.last_time").alias("last_time"), age.cast("int").alias("age_days"))
        .where(~F.col("status_key").isin(*FINAL_STATUSES) & (F.col("age_days") >= min_days))
    )


def status_transition_counts(events: DataFrame) -> DataFrame:
    """How often each status follows each other within a leg's log."""
    order = [F.col("CreatedTime"), F.col("Id")]
    e = ev.drop_replays(ev.with_keys(events.where(F.col("ShipmentId").isNotNull())),
                        [F.col("ShipmentId")], order)
    nxt = F.lead("status_key").over(W.partitionBy("ShipmentId").orderBy(*order))
    return (
        e.select("ShipmentId", F.col("status_key").alias("from_status"), nxt.alias("to_status"))
        .where(F.col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"),
             F.countDistinct("ShipmentId").alias("legs"))
    )


def order_timeline(events: DataFrame) -> DataFrame:
    """Each request's distinct events as one list ordered by (time, id).

    Replayed copies are identical structs, so ``collect_set`` drops them while
    aggregating, without a separate de-duplication shuffle.
    """
    item = F.struct(
        F.col("CreatedTime").alias("created_time"),
        F.col("Id").alias("event_id"),
        norm_key("Status").alias("status_key"),
        norm_key("State").alias("state_key"),
        F.col("ShipperId").alias("shipper_id"),
    )
    per_req = (
        events.where(F.col("ShipmentRequestId").isNotNull())
        .groupBy(F.col("ShipmentRequestId").alias("request_id"))
        .agg(F.array_sort(F.collect_set(item)).alias("items"),
             F.min("CreatedTime").alias("first_time"),
             F.max("CreatedTime").alias("last_time"))
    )
    ordered = F.transform("items", lambda x: F.struct(
        x["event_id"].alias("event_id"), x["created_time"].alias("created_time"),
        x["status_key"].alias("status_key"), x["state_key"].alias("state_key"),
        x["shipper_id"].alias("shipper_id")))
    return per_req.select("request_id", ordered.alias("events"),
                          F.size("items").cast("int").alias("event_count"),
                          "first_time", "last_time")


# ---------------------------------------------------------------------------
# League tables and rates
# ---------------------------------------------------------------------------

def top_senders_by_month(requests: DataFrame, groups: DataFrame, users: DataFrame,
                         legs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` resolved senders with most fact-spine requests per month.

    Counts are combined map-side per (month, sender) before the shuffle, so a
    sender holding an eighth of all requests is still one small row per task.
    """
    senders = resolve_sender(groups, users).select(F.col("group_id").alias("__g"), "sender_id")
    counts = (
        fact_spine_requests(requests, legs)
        .join(senders, F.col("GroupShipmentId") == F.col("__g"), "inner")
        .where(F.col("sender_id").isNotNull())
        .groupBy(year_month("CreatedTime").alias("month"), "sender_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    rank = F.row_number().over(W.partitionBy("month").orderBy(F.desc("requests"), "sender_id"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n) \
                 .select("month", F.col("rank").cast("int").alias("rank"), "sender_id", "requests")


def pickup_sla_compliance_monthly(requests: DataFrame, events: DataFrame,
                                  start: dt.datetime = sh.FACT_START) -> DataFrame:
    req = sh.expected_pickup_time(requests.where(F.col("CreatedTime") >= sh.ts(start))) \
        .where(F.col("expected_pickup_time").isNotNull())
    j = req.join(sh.pickup_times(events), F.col("request_id") == F.col("__rid"), "left")
    picked, due = F.col("picked_up_time"), F.col("expected_pickup_time")
    return (
        j.groupBy(year_month("request_time").alias("month"), "tier")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count(F.when(picked <= due, F.lit(1))).alias("on_time"),
             F.count(F.when(picked > due, F.lit(1))).alias("late"),
             F.count(F.when(picked.isNull(), F.lit(1))).alias("not_picked"))
        .withColumn("on_time_rate", _ratio(F.col("on_time"), F.col("requests")))
    )


def delivery_success_by_rider_month(events: DataFrame) -> DataFrame:
    s = norm_key("Status")
    done = (s == "completed") & F.col("State").isNull() & F.col("ShipmentId").isNotNull()
    fail = s == "sendunsuccessful"
    out = (
        events.where(F.col("ShipperId").isNotNull())
        .groupBy(F.col("ShipperId").alias("rider_id"), year_month("CreatedTime").alias("month"))
        .agg(F.countDistinct(F.when(done, F.col("ShipmentId"))).alias("delivered"),
             F.countDistinct(F.when(fail, F.col("Id"))).alias("failed"))
        .where((F.col("delivered") + F.col("failed")) > 0)
    )
    return out.withColumn("success_rate",
                          _ratio(F.col("delivered"), F.col("delivered") + F.col("failed")))


def rider_daily_workload(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ShipperId").isNotNull())
        .groupBy(F.col("ShipperId").alias("rider_id"), F.to_date("CreatedTime").alias("day"))
        .agg(F.countDistinct("Id").alias("events"),
             F.countDistinct("ShipmentId").alias("legs"),
             F.countDistinct("ShipmentRequestId").alias("requests"))
    )


def carrier_share_by_month(events: DataFrame, legs: DataFrame, users: DataFrame,
                           since: dt.datetime = sh.FACT_START) -> DataFrame:
    assign = (
        sh.carrier_events(events, legs, sh.ts(since))
        .where(F.col("status_key").isin("active", "3pls_picking"))
        .groupBy("order_code")
        .agg(F.min_by(F.struct("CreatedTime", "ShipperId"), F.struct("CreatedTime", "Id")).alias("a"))
    )
    names = users.select(F.col("Id").alias("__uid"), F.col("Name").alias("__name"))
    per = (
        assign.join(names, F.col("a.ShipperId") == F.col("__uid"), "left")
        .groupBy(year_month("a.CreatedTime").alias("month"),
                 carrier_name(F.col("__name")).alias("carrier"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(W.partitionBy("month"))
    return per.withColumn("share", _ratio(F.col("orders"), total))


def delivered_requests(requests: DataFrame, delivered: DataFrame) -> DataFrame:
    """Requests with an order code whose order has a first completed delivery.

    ``delivered`` is :func:`tallyhub.plans.shipments.first_completed_deliveries`.
    """
    delivered = delivered.select(F.col("order_code").alias("__code"), "delivered_time")
    return requests.where(F.col("OrderCode").isNotNull()) \
                   .join(delivered, F.col("OrderCode") == F.col("__code"), "inner")


def cod_by_sender_month(requests: DataFrame, groups: DataFrame, users: DataFrame,
                        delivered: DataFrame) -> DataFrame:
    senders = resolve_sender(groups, users).select(F.col("group_id").alias("__g"), "sender_id")
    return (
        delivered_requests(requests, delivered)
        .join(senders, F.col("GroupShipmentId") == F.col("__g"), "left")
        .groupBy("sender_id", year_month("delivered_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("COD").alias("cod_total"))
    )


def cod_payout_outstanding(requests: DataFrame, legs: DataFrame, groups: DataFrame, users: DataFrame,
                           events: DataFrame, as_of: str = "2023-07-01") -> DataFrame:
    """Cash collected from receivers but not yet paid out, per resolved sender, with its age.

    A request is paid out when the log of any of its legs says so.
    """
    delivered = sh.first_completed_deliveries(events, requests, legs)
    senders = resolve_sender(groups, users).select(F.col("group_id").alias("__g"), "sender_id")
    paid = events.where((norm_key("Status") == "completed") & (norm_key("State") == "ispaidcodtocustomer")) \
                 .select("ShipmentId").distinct()
    paid_requests = legs.join(paid, F.col("Id") == F.col("ShipmentId")).select(
        F.col("ShipmentRequestId").alias("__paid")).distinct()
    return (
        delivered_requests(requests.where(sh.live() & (F.col("COD") > 0)), delivered)
        .join(paid_requests, F.col("Id") == F.col("__paid"), "left_anti")
        .join(senders, F.col("GroupShipmentId") == F.col("__g"), "left")
        .groupBy("sender_id")
        .agg(F.count("*").alias("outstanding_orders"), F.sum("COD").alias("outstanding_cod"),
             F.min("delivered_time").alias("oldest_delivery"))
        .withColumn("oldest_days", F.date_diff(F.lit(as_of).cast("date"), F.to_date("oldest_delivery")))
    )


def trip_settlement(legs: DataFrame, requests: DataFrame, trip_riders: DataFrame, users: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Per trip with delivery legs: its rider, how the legs ended and the cash collected.

    The log is reduced to one row per leg first. Legs then add up per trip and
    request, so the cash of a request with several delivered legs counts once.
    """
    delivered = (norm_key("Status") == "completed") & F.col("State").isNull()
    failed = norm_key("Status") == "sendunsuccessful"
    ends = events.where(delivered | failed).groupBy(F.col("ShipmentId").alias("__leg")).agg(
        F.min(F.when(delivered, F.col("CreatedTime"))).alias("first"),
        F.max(F.when(delivered, F.col("CreatedTime"))).alias("last"))
    per_request = (
        legs.where((norm_key("ShipmentType") == "delivery") & sh.live() & F.col("GroupShipmentId").isNotNull())
        .select("Id", "ShipmentRequestId", F.col("GroupShipmentId").alias("trip_id"))
        .join(ends, F.col("Id") == F.col("__leg"), "left")
        .groupBy("trip_id", "ShipmentRequestId")
        .agg(F.count("first").alias("delivered"), F.count("__leg").alias("ended"), F.count("*").alias("legs"),
             F.min("first").alias("first"), F.max("last").alias("last"))
    )
    cash = requests.select(F.col("Id").alias("__request"), "COD")
    trips = (
        per_request.join(cash, F.col("ShipmentRequestId") == F.col("__request"), "left")
        .groupBy("trip_id")
        .agg(F.sum("delivered").alias("delivered_legs"),
             F.sum(F.col("ended") - F.col("delivered")).alias("failed_legs"),
             F.sum(F.col("legs") - F.col("ended")).alias("open_legs"),
             F.coalesce(F.sum(F.when(F.col("delivered") > 0, F.col("COD"))), F.lit(0)).cast("decimal(28,2)")
             .alias("cash_collected"),
             F.min("first").alias("first_delivery"), F.max("last").alias("last_delivery"))
    )
    riders = sh.selected_riders(trip_riders, users).withColumnRenamed("trip_id", "__trip")
    return trips.join(riders, F.col("trip_id") == F.col("__trip"), "left").select(
        "trip_id", "rider_id", "rider_name", "delivered_legs", "failed_legs", "open_legs", "cash_collected",
        "first_delivery", "last_delivery")


def return_rate_by_partner(requests: DataFrame, legs: DataFrame, events: DataFrame) -> DataFrame:
    returned = (
        events.where(norm_key("Status") == "returned")
        .select(F.col("ShipmentRequestId").alias("__rid")).distinct()
        .withColumn("__ret", F.lit(1))
    )
    return (
        fact_spine_requests(requests, legs)
        .join(returned, F.col("Id") == F.col("__rid"), "left")
        .groupBy(F.col("PartnerId").alias("partner_id"), year_month("CreatedTime").alias("month"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count("__ret").alias("returned"))
        .withColumn("return_rate", _ratio(F.col("returned"), F.col("requests")))
    )


def delivery_lead_times(requests: DataFrame, delivered: DataFrame) -> DataFrame:
    return delivered_requests(requests, delivered).select(
        "PickupCity", "CreatedTime", service_tier("ServiceType").alias("tier"),
        hours_between("delivered_time", "CreatedTime").alias("lead_hours"))


def delivery_lead_time_by_city(requests: DataFrame, delivered: DataFrame) -> DataFrame:
    return (
        delivery_lead_times(requests, delivered)
        .groupBy(F.col("PickupCity").alias("city"), year_month("CreatedTime").alias("month"))
        .agg(F.count(F.lit(1)).alias("delivered"), F.avg("lead_hours").alias("avg_lead_hours"),
             F.max("lead_hours").alias("max_lead_hours"))
    )


def approx_lead_time_quantiles(requests: DataFrame, delivered: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("lead_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        delivery_lead_times(requests, delivered).groupBy("tier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("tier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


# ---------------------------------------------------------------------------
# Incrementally maintained latest status
# ---------------------------------------------------------------------------

def latest_event_per_order(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Latest event by (CreatedTime, Id) per leg order code."""
    codes = legs.where(F.col("OrderCode").isNotNull()).select(
        F.col("Id").alias("__leg"), F.col("OrderCode").alias("order_code"))
    keyed = events.join(codes, F.col("ShipmentId") == F.col("__leg"), "inner").select(
        "order_code", F.col("Id").alias("event_id"), F.col("CreatedTime").alias("created_time"),
        F.col("Status").alias("status"))
    return pick_per_key(keyed, ["order_code"], ["created_time", "event_id"])


def latest_status_upsert(spark: SparkSession, events: DataFrame, legs: DataFrame,
                         cutoff: dt.datetime, table_dir: str) -> DataFrame:
    """Keep a latest-status table current by merging a new period into it.

    The snapshot at ``table_dir`` is first loaded with the latest event per
    order code before ``cutoff`` (unless a version exists); the period from
    ``cutoff`` on is then reduced the same way and merged by order code as a
    new snapshot version. Returns the merged version.
    """
    table = SnapshotTable(spark, table_dir)
    before = events.where(F.col("CreatedTime") < sh.ts(cutoff))
    after = events.where(F.col("CreatedTime") >= sh.ts(cutoff))
    if table.current_version() is None:
        table.write_next(latest_event_per_order(before, legs).withColumn("origin", F.lit("target")))
    target = table.read()
    source = checkpoint(latest_event_per_order(after, legs).withColumn("origin", F.lit("source")))
    version = table.write_next(upsert(target, source.select(*target.columns), "order_code"))
    return table.read(target.schema, version)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _delivered(t: Tables) -> DataFrame:
    return sh.first_completed_deliveries(t.tracking_events(), t.shipment_requests(),
                                         t.shipment_legs())


def daily_status_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_status_snapshot(_t(spark, root).tracking_events())


def aging_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aging_open_orders(t.tracking_events(), t.shipment_requests())


def status_transition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return status_transition_counts(_t(spark, root).tracking_events())


def order_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return order_timeline(_t(spark, root).tracking_events())


def top_senders_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return top_senders_by_month(t.shipment_requests(), t.request_groups(), t.app_users(),
                                t.shipment_legs())


def pickup_sla_compliance_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pickup_sla_compliance_monthly(t.shipment_requests(), t.tracking_events())


def delivery_success_by_rider_month_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_success_by_rider_month(_t(spark, root).tracking_events())


def rider_daily_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return rider_daily_workload(_t(spark, root).tracking_events())


def carrier_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return carrier_share_by_month(t.tracking_events(), t.shipment_legs(), t.app_users())


def cod_by_sender_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cod_by_sender_month(t.shipment_requests(), t.request_groups(), t.app_users(), _delivered(t))


def cod_payout_outstanding_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cod_payout_outstanding(t.shipment_requests(), t.shipment_legs(), t.request_groups(), t.app_users(),
                                  t.tracking_events())


def trip_settlement_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return trip_settlement(t.shipment_legs(), t.shipment_requests(), t.trip_riders(), t.app_users(),
                           t.tracking_events())


def return_rate_by_partner_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return return_rate_by_partner(t.shipment_requests(), t.shipment_legs(), t.tracking_events())


def delivery_lead_time_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return delivery_lead_time_by_city(t.shipment_requests(), _delivered(t))


def approx_lead_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx_lead_time_quantiles(t.shipment_requests(), _delivered(t))


# First instant of the period merged by the packaged incremental-upsert job.
UPSERT_CUTOFF = dt.datetime(2023, 1, 1)


def latest_status_incremental_upsert_job(spark: SparkSession, root: str,
                                         table_dir: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = latest_status_upsert(spark, t.tracking_events(), t.shipment_legs(), UPSERT_CUTOFF,
                               table_dir or run_dir(spark, "latest_status"))
    return out.select("order_code", "event_id", "created_time", "status", "origin")
