"""Parcel-logistics building blocks: spines, milestones, carrier data, deadlines.

Each function takes the raw tables it needs and returns one DataFrame. The
last-status report and the shipment fact are assembled from these pieces in
:mod:`tallyhub.plans.last_status` and :mod:`tallyhub.plans.fact`.

Shared conventions:

* status, state and leg-type codes compare on their normalised key (lower
  case, trailing blanks cut) unless stated otherwise;
* a row is soft-deleted when ``DataStatus = 2``; ``live`` filters keep NULL;
* replayed tracking events (same ``Id``) count once;
* "first"/"last" picks order by a struct ending in ``Id``, NULL times lowest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.functions import sla
from tallyhub.functions.dates import hours_between
from tallyhub.functions.tiers import carrier_name, service_tier
from tallyhub.operators.events import (
    LOCAL_HUB,
    RETURN_SUCCEEDED_NOTE,
    SC_HUB,
    SEGMENT_FAIL_RETURN,
    request_windows,
    with_keys,
    with_order_codes,
)
from tallyhub.operators.latest import latest_per_key_keep_null, pick_per_key
from tallyhub.sources.tables import norm_key

# Start of the shipment fact: requests and 3PL events from this instant on.
FACT_START = dt.datetime(2022, 1, 1)
# Internal and test partners left out of the shipment fact.
EXCLUDED_PARTNERS = (1037, 1067, 1066, 1053)
# Look-back of the last-status report, in days.
LAST_STATUS_DAYS = 60


def ts(value: dt.datetime | str | None) -> Column:
    """A wall-clock timestamp literal; None means the session's current local time."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def live(col: str = "DataStatus") -> Column:
    """Not soft-deleted; a NULL status counts as live."""
    return F.col(col).isNull() | (F.col(col) != 2)


def live_known(col: str = "DataStatus") -> Column:
    """Not soft-deleted, with the status known (NULL is not live here)."""
    return F.col(col) != 2


def _first(cond: Column, value: Column, order: list[Column]) -> Column:
    """Value of the least row by ``order`` among rows where ``cond`` holds."""
    return F.min_by(value, F.when(cond, F.struct(*order)))


def _last(cond: Column, value: Column, order: list[Column]) -> Column:
    """Value of the greatest row by ``order`` among rows where ``cond`` holds."""
    return F.max_by(value, F.when(cond, F.struct(*order)))


def _at(cond: Column, value: Column) -> Column:
    """Value of the row where ``cond`` holds; used where ``cond`` picks one rank."""
    return F.max(F.when(cond, value))


# ---------------------------------------------------------------------------
# Request and leg spines
# ---------------------------------------------------------------------------

def latest_leg_per_order(legs: DataFrame) -> DataFrame:
    """Newest live leg per order code; every leg without an order code kept."""
    narrow = legs.where(live()).select("Id", "OrderCode", "ShipmentRequestId", "Status")
    kept = latest_per_key_keep_null(narrow, "OrderCode", ["Id"], rank_col="row_no", row_id=["Id"])
    return kept.select(
        F.col("Id").alias("leg_id"),
        F.col("OrderCode").alias("order_code"),
        F.col("ShipmentRequestId").alias("request_id"),
        F.col("Status").alias("status"),
        "row_no",
    )


def fact_spine_rows(requests: DataFrame, legs: DataFrame, start: dt.datetime = FACT_START,
                    excluded_partners: tuple[int, ...] = EXCLUDED_PARTNERS) -> DataFrame:
    """Requests since ``start`` after the business filters, paired with their legs.

    Keeps the request and leg columns (leg columns prefixed ``leg_``).
    Deleted legs drop their whole row, so a request whose legs are all deleted
    vanishes while a request without any leg stays once.
    """
    req = requests.where(
        (F.col("CreatedTime") >= ts(start))
        & ~F.col("PartnerId").isin(*excluded_partners)
        & live()
        & (norm_key("Status") != "wrongrequest")
    )
    leg = legs.select(*[F.col(c).alias(f"leg_{c}") for c in legs.columns])
    return (
        req.join(leg, F.col("Id") == F.col("leg_ShipmentRequestId"), "left")
        .where(live("leg_DataStatus"))
        .withColumn("ma_package_", F.coalesce("OrderCode", "leg_OrderCode"))
    )


def fact_spine(requests: DataFrame, legs: DataFrame) -> DataFrame:
    return fact_spine_rows(requests, legs).select(
        F.col("Id").alias("request_id"),
        F.col("leg_Id").alias("leg_id"),
        "ma_package_",
        F.col("PartnerId").alias("partner_id"),
        F.col("CreatedTime").alias("request_time"),
    )


def newest_per_customer_code(rows: DataFrame) -> DataFrame:
    """The row with the newest leg per leg customer code, and every row without such a code.

    Adds ``last_updated_datetime``, the later of the request's and the leg's creation.
    """
    rows = rows.withColumn(
        "last_updated_datetime",
        F.when(F.col("leg_CreatedTime").isNull()
               | (F.col("leg_CreatedTime") <= F.col("CreatedTime")), F.col("CreatedTime"))
        .otherwise(F.col("leg_CreatedTime")),
    )
    return latest_per_key_keep_null(
        rows, "leg_CustomerOrderCode", ["leg_CreatedTime", "leg_Id", "Id"], row_id=["Id", "leg_Id"])


def newest_per_package(rows: DataFrame) -> DataFrame:
    """The last updated row per ``ma_package_``; all NULL codes collapse to one row."""
    return pick_per_key(rows, ["ma_package_"], ["last_updated_datetime", "leg_Id", "Id"])


def dedup_fact_rows(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``ma_package_``, via the customer's own code first.

    Step 1 keeps, per leg customer code, the row with the newest leg; rows
    without a customer code pass. Step 2 keeps the newest
    ``last_updated_datetime`` per ``ma_package_``, and all NULL codes collapse
    to one row. Ties go to the higher leg id, then the higher request id
    (a missing leg ranks lowest). Two orders sharing a customer code thus keep
    only one. ``rows`` must carry ``Id``, ``CreatedTime``, ``leg_Id``,
    ``leg_CreatedTime``, ``leg_CustomerOrderCode`` and ``ma_package_``. Only
    ``columns`` are returned if given; they include those that step 2 reads.
    """
    first = newest_per_customer_code(rows)
    return newest_per_package(first.select(*columns) if columns else first)


def fact_spine_dedup(requests: DataFrame, legs: DataFrame) -> DataFrame:
    narrow = fact_spine_rows(
        requests.select("Id", "CreatedTime", "PartnerId", "DataStatus", "Status", "OrderCode"),
        legs.select("Id", "ShipmentRequestId", "DataStatus", "OrderCode", "CreatedTime",
                    "CustomerOrderCode"))
    return dedup_fact_rows(narrow).select(
        "ma_package_",
        F.col("Id").alias("request_id"),
        F.col("leg_Id").alias("leg_id"),
        "last_updated_datetime",
    )


def last_status_rows(groups: DataFrame, requests: DataFrame, legs: DataFrame,
                     as_of: dt.datetime | None, days: int = LAST_STATUS_DAYS) -> DataFrame:
    """Live groups and their recent live requests, each with its live legs.

    Legs pair only when their ``DataStatus`` is known and not 2; a request with
    no pairing leg gives one row with NULL leg columns (prefixed ``leg_``).
    Rows of the same leg order code keep only the highest leg id (``row_no``
    1); rows whose leg has no order code stay with ``row_no`` NULL. Request
    columns keep their names; group columns are prefixed ``group_``.
    """
    since = F.timestamp_add("DAY", F.lit(-days), ts(as_of))
    grp = groups.where(live()).select(*[F.col(c).alias(f"group_{c}") for c in groups.columns])
    req = requests.where(live() & (F.col("CreatedTime") >= since))
    leg = legs.where(live_known()).select(*[F.col(c).alias(f"leg_{c}") for c in legs.columns])
    rows = (
        grp.join(req, F.col("GroupShipmentId") == F.col("group_Id"), "inner")
        .join(leg, F.col("Id") == F.col("leg_ShipmentRequestId"), "left")
    )
    return latest_per_key_keep_null(rows, "leg_OrderCode", ["leg_Id"], rank_col="row_no",
                                    row_id=["Id", "leg_Id"])


def last_status_spine(groups: DataFrame, requests: DataFrame, legs: DataFrame,
                      as_of: dt.datetime | None) -> DataFrame:
    narrow = last_status_rows(
        groups.select("Id", "DataStatus"),
        requests.select("Id", "GroupShipmentId", "DataStatus", "CreatedTime", "OrderCode"),
        legs.select("Id", "ShipmentRequestId", "DataStatus", "OrderCode"), as_of)
    return narrow.select(
        F.col("group_Id").alias("group_id"),
        F.col("Id").alias("request_id"),
        F.col("leg_Id").alias("leg_id"),
        F.col("OrderCode").alias("order_code"),
        "row_no",
    )


def order_code_mismatches(legs: DataFrame, requests: DataFrame) -> DataFrame:
    """Legs whose order code differs from their request's (exact comparison)."""
    req = requests.select(F.col("Id").alias("__rid"), F.col("OrderCode").alias("request_code"))
    j = legs.join(req, F.col("ShipmentRequestId") == F.col("__rid"), "inner")
    leg_code, req_code = F.col("OrderCode"), F.col("request_code")
    kind = (F.when(leg_code.isNotNull() & req_code.isNull(), F.lit("leg_only"))
            .when(leg_code.isNull() & req_code.isNotNull(), F.lit("request_only"))
            .otherwise(F.lit("different")))
    return j.where(~leg_code.eqNullSafe(req_code)).select(
        F.col("Id").alias("leg_id"),
        F.col("ShipmentRequestId").alias("request_id"),
        leg_code.alias("leg_code"),
        req_code.alias("request_code"),
        kind.alias("kind"),
    )


def duplicate_customer_order_codes(requests: DataFrame) -> DataFrame:
    """Customer order codes held by two or more requests.

    Codes are counted first, so only shared ones collect their lists.
    """
    shared = (requests.where(F.col("CustomerOrderCode").isNotNull())
              .groupBy(F.col("CustomerOrderCode").alias("__code"))
              .agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2"))
    return (
        requests.join(shared, F.col("CustomerOrderCode") == F.col("__code"), "left_semi")
        .groupBy(F.col("CustomerOrderCode").alias("customer_order_code"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.array_sort(F.collect_list("OrderCode")).alias("order_codes"),
            F.array_sort(F.collect_list("Id")).alias("request_ids"),
        )
    )


# ---------------------------------------------------------------------------
# Riders, senders, carriers
# ---------------------------------------------------------------------------

def selected_riders(trip_riders: DataFrame, users: DataFrame) -> DataFrame:
    """Per trip: number of selected riders, the lowest selected rider and their name."""
    selected = F.col("IsSelected") == 1
    per_trip = trip_riders.groupBy(F.col("GroupShipmentId").alias("trip_id")).agg(
        F.count(F.when(selected, F.lit(1))).alias("selected_count"),
        F.min(F.when(selected, F.col("UserId"))).alias("rider_id"),
    )
    names = users.select(F.col("Id").alias("__uid"), F.col("Name").alias("rider_name"))
    return per_trip.join(names, F.col("rider_id") == F.col("__uid"), "left").drop("__uid")


def three_pl_codes(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Order codes with a 3PL assignment event (``Active`` or ``3pls_picking``)."""
    e = events.where((F.col("Is3Pls") == 1)
                     & norm_key("Status").isin("active", "3pls_picking"))
    codes = legs.where(F.col("OrderCode").isNotNull()).select(
        F.col("Id").alias("__leg"), F.col("OrderCode").alias("code_3pl"))
    return e.join(codes, F.col("ShipmentId") == F.col("__leg"), "inner") \
            .select("code_3pl").distinct()


def carrier_attribution(requests: DataFrame, legs: DataFrame, trip_riders: DataFrame,
                        users: DataFrame, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Third-party carrier of each live leg, with pickup and delivery city for 3PL orders."""
    riders = selected_riders(trip_riders, users).select("trip_id", "rider_name")
    req = requests.select(F.col("Id").alias("__rid"), F.col("StoreId").alias("__store"),
                          F.col("ReceiverCity").alias("__receiver_city"))
    store = stores.select(F.col("Id").alias("__sid"), F.col("City").alias("__store_city"))
    j = (
        legs.where(live())
        .join(riders, F.col("GroupShipmentId") == F.col("trip_id"), "left")
        .join(three_pl_codes(events, legs), F.col("OrderCode") == F.col("code_3pl"), "left")
        .join(req, F.col("ShipmentRequestId") == F.col("__rid"), "left")
        .join(store, F.col("__store") == F.col("__sid"), "left")
    )
    is_3pl = F.col("code_3pl").isNotNull()
    return j.select(
        F.col("Id").alias("leg_id"),
        F.col("OrderCode").alias("order_code"),
        "rider_name",
        is_3pl.alias("is_3pl"),
        F.when(is_3pl, carrier_name(F.col("rider_name"))).alias("carrier"),
        F.when(is_3pl, F.col("__store_city")).alias("pickup_city"),
        F.when(is_3pl, F.col("__receiver_city")).alias("delivery_city"),
    )


def carrier_events(events: DataFrame, legs: DataFrame, since: Column) -> DataFrame:
    """3PL events from ``since`` on, with the order code of their leg."""
    codes = legs.where(F.col("OrderCode").isNotNull()).select(
        F.col("Id").alias("__leg"), F.col("OrderCode").alias("order_code"))
    return with_keys(
        events.where((F.col("Is3Pls") == 1) & (F.col("CreatedTime") >= since))
        .join(codes, F.col("ShipmentId") == F.col("__leg"), "inner")
    )


def carrier_milestones(events: DataFrame, legs: DataFrame, since: Column,
                       with_return: bool = True) -> DataFrame:
    """Earliest 3PL assignment, pickup (and return) time per order code.

    Minimums ignore replayed copies, so no de-duplication is needed.
    """
    e = carrier_events(events, legs, since)
    s = F.col("status_key")
    statuses = ["active", "3pls_picking", "pickuped"] + (["returned"] if with_return else [])
    aggs = [
        F.min(F.when(s.isin("active", "3pls_picking"), F.col("CreatedTime"))).alias("assign_time"),
        F.min(F.when(s == "pickuped", F.col("CreatedTime"))).alias("pickup_time"),
    ]
    if with_return:
        aggs.append(F.min(F.when(s == "returned", F.col("CreatedTime"))).alias("return_time"))
    return e.where(s.isin(*statuses)).groupBy("order_code").agg(*aggs)


def latest_carrier_status(events: DataFrame, legs: DataFrame, status_map: DataFrame,
                          since: dt.datetime = FACT_START) -> DataFrame:
    """Newest 3PL event per order code, its raw status and the carrier's label.

    The label map is reduced to one label per normalised status (the lowest
    non-NULL label) before the join, so repeated or conflicting map rows
    cannot multiply orders.
    """
    last = (
        carrier_events(events, legs, ts(since))
        .groupBy("order_code")
        .agg(F.max_by(F.struct("Id", "Status", "status_key"), F.col("Id")).alias("e"))
        .select("order_code", F.col("e.Id").alias("last_event_id"),
                F.col("e.Status").alias("status_raw"), F.col("e.status_key").alias("__key"))
    )
    labels = status_map.groupBy(norm_key("ts_status").alias("__map_key")) \
                       .agg(F.min("status_3pl").alias("status_3pl"))
    return (
        last.join(labels, F.col("__key") == F.col("__map_key"), "left")
        .select("order_code", "last_event_id", "status_raw", "status_3pl")
    )


# ---------------------------------------------------------------------------
# Milestones from the raw log
# ---------------------------------------------------------------------------

def closed_time_per_leg(events: DataFrame) -> DataFrame:
    """First completion entry of each leg by modification time (NULL first, then Id)."""
    done = events.where(
        (norm_key("Status") == "completed") & live_known() & F.col("ShipmentId").isNotNull())
    first = F.min_by(F.struct("Id", "ModifiedTime", "ShipperId"),
                     F.struct(F.col("ModifiedTime"), F.col("Id")))
    return done.groupBy(F.col("ShipmentId").alias("leg_id")).agg(first.alias("e")).select(
        "leg_id",
        F.col("e.Id").alias("closed_event_id"),
        F.col("e.ModifiedTime").alias("closed_time"),
        F.col("e.ShipperId").alias("shipper_id"),
    )


def in_transit_flag(requests: DataFrame, events: DataFrame) -> DataFrame:
    """1 when a request's highest-Id event is a handover in progress, else 0."""
    last = (
        events.where(F.col("ShipmentRequestId").isNotNull())
        .groupBy(F.col("ShipmentRequestId").alias("__rid"))
        .agg(F.max("Id").alias("last_event_id"),
             F.max_by(norm_key("Status"), F.col("Id")).alias("__status"))
    )
    return (
        requests.select(F.col("Id").alias("request_id"))
        .join(last, F.col("request_id") == F.col("__rid"), "left")
        .select("request_id", "last_event_id",
                F.when(F.col("__status") == "handing_over", F.lit(1)).otherwise(F.lit(0))
                .cast("int").alias("is_on_transit"))
    )


def leg_rider_milestones(legs: DataFrame, trip_riders: DataFrame, users: DataFrame,
                         events: DataFrame) -> DataFrame:
    """Per live leg: first completion and return by its selected rider, and the
    first pickup of its request's pickup leg (lowest event ``Id`` each)."""
    riders = selected_riders(trip_riders, users).select("trip_id", "rider_id")
    s = norm_key("Status")
    by_rider = (
        events.where(F.col("State").isNull() & s.isin("completed", "returned"))
        .groupBy(F.col("ShipmentId").alias("__leg"), F.col("ShipperId").alias("__rider"))
        .agg(
            F.min_by(F.col("CreatedTime"), F.when(s == "completed", F.col("Id")))
            .alias("complete_datetime"),
            F.min_by(F.col("CreatedTime"), F.when(s == "returned", F.col("Id")))
            .alias("return_datetime"),
        )
    )
    first_pickup = (
        events.where(s == "pickuped")
        .groupBy(F.col("ShipmentId").alias("__pleg"))
        .agg(F.min_by("CreatedTime", "Id").alias("picked_up_datetime"))
    )
    pickup_leg = pick_per_key(
        legs.where(live_known() & (norm_key("ShipmentType") == "pickup")
                   & (norm_key("Status") == "pickuped"))
        .select(F.col("ShipmentRequestId").alias("__preq"), F.col("Id").alias("pickup_leg_id")),
        ["__preq"], ["pickup_leg_id"])
    return (
        legs.where(live_known())
        .join(riders, F.col("GroupShipmentId") == F.col("trip_id"), "left")
        .join(by_rider, (F.col("Id") == F.col("__leg")) & (F.col("rider_id") == F.col("__rider")),
              "left")
        .join(pickup_leg, F.col("ShipmentRequestId") == F.col("__preq"), "left")
        .join(first_pickup, F.col("pickup_leg_id") == F.col("__pleg"), "left")
        .select(F.col("Id").alias("leg_id"), "rider_id", "complete_datetime",
                "return_datetime", "picked_up_datetime")
    )


def pickup_times(events: DataFrame) -> DataFrame:
    """Per request: ``CreatedTime`` of its latest ``Pickuped`` event by
    (``ModifiedTime``, ``Id``), NULL modification times lowest."""
    return (
        events.where((norm_key("Status") == "pickuped") & F.col("ShipmentRequestId").isNotNull())
        .groupBy(F.col("ShipmentRequestId").alias("__rid"))
        .agg(F.max_by(F.col("CreatedTime"), F.struct("ModifiedTime", "Id"))
             .alias("picked_up_time"))
    )


# ---------------------------------------------------------------------------
# Milestones from the ranked view (one aggregation per order code)
# ---------------------------------------------------------------------------

def _s(key: str) -> Column:
    return F.col("status_key") == key


def delivery_attempt_times(ranked: DataFrame) -> DataFrame:
    fail = _s("sendunsuccessful")
    return ranked.where(fail).groupBy("order_code").agg(
        F.count(F.lit(1)).alias("fail_count"),
        _at(F.col("rn_modified_desc") == 1, F.col("CreatedTime")).alias("last_fail_time"),
        _at(F.col("rn_modified_desc") == 1, F.col("ReasonSendUnsuccess")).alias("last_fail_reason"),
        _at(F.col("rn_modified") == 2, F.col("ModifiedTime")).alias("second_fail_modified_time"),
    )


def pickup_milestones(ranked: DataFrame) -> DataFrame:
    top = F.col("rn_modified_desc") == 1
    return (
        ranked.groupBy("order_code").agg(
            F.max(_s("pickuped") | _s("pickupunsuccessful")).alias("__any"),
            _at(_s("pickuped") & top, F.col("CreatedTime")).alias("picked_up_time"),
            _at(_s("pickuped") & top, F.col("ShipperId")).alias("picked_up_shipper_id"),
            _at(_s("pickupunsuccessful") & top, F.col("CreatedTime")).alias("pickup_fail_time"),
            _at(_s("pickupunsuccessful") & top, F.col("ReasonPickUpUnsuccessful"))
            .alias("pickup_fail_reason"),
            F.max(F.when(top & (F.col("state_key") == "pickupfailed"), F.col("CreatedTime")))
            .alias("pickup_failed_time"),
        )
        .where(F.col("__any"))
        .drop("__any")
    )


def return_milestones(ranked: DataFrame) -> DataFrame:
    ret_leg = F.col("leg_type") == "return"
    return (
        ranked.where(_s("returning") | _s("returned")).groupBy("order_code").agg(
            F.max(F.when(_s("returning") & (F.col("rn_modified_desc") == 1) & ret_leg,
                         F.col("ModifiedTime"))).alias("start_returning_time"),
            F.max(F.when(_s("returned") & (F.col("rn_modified") == 1) & ret_leg,
                         F.col("ModifiedTime"))).alias("completed_returned_time"),
            F.min(F.when(_s("returned") & (F.col("Note") == F.lit(RETURN_SUCCEEDED_NOTE)),
                         F.col("CreatedTime"))).alias("returned_time"),
        )
    )


def first_completed_deliveries(events: DataFrame, requests: DataFrame,
                               legs: DataFrame) -> DataFrame:
    """First plain completion per order code, without building the ranked view.

    The first completion by (``CreatedTime``, ``Id``) is a ``min_by`` that
    combines map-side, so this needs only the two order-code lookups and one
    aggregation; replays cannot change a minimum.
    """
    done = with_keys(events).where((F.col("status_key") == "completed") & F.col("State").isNull())
    first = (
        with_order_codes(done, requests, legs)
        .where(F.col("order_code").isNotNull())
        .groupBy("order_code")
        .agg(F.min_by(F.struct("Id", "CreatedTime", "ShipperId"),
                      F.struct("CreatedTime", "Id")).alias("e"))
    )
    return first.select(
        "order_code",
        F.col("e.Id").alias("delivered_event_id"),
        F.col("e.CreatedTime").alias("delivered_time"),
        F.col("e.ShipperId").alias("delivered_shipper_id"),
    )


def first_completed_delivery(ranked: DataFrame) -> DataFrame:
    done = _s("completed") & F.col("State").isNull() & (F.col("rn_completed") == 1)
    return ranked.where(done).select(
        "order_code",
        F.col("Id").alias("delivered_event_id"),
        F.col("CreatedTime").alias("delivered_time"),
        F.col("ShipperId").alias("delivered_shipper_id"),
    )


def handover_times(ranked: DataFrame) -> DataFrame:
    return (
        ranked.where(_s("handing_over") | _s("handed_over")).groupBy("order_code").agg(
            _at(_s("handing_over") & (F.col("rn_modified") == 1), F.col("CreatedTime"))
            .alias("send_handing_over_time"),
            _at(_s("handed_over") & (F.col("rn_modified") == 1), F.col("CreatedTime"))
            .alias("send_handed_over_time"),
            _at(_s("handing_over") & (F.col("rn_modified_desc") == 1), F.col("ModifiedTime"))
            .alias("max_handing_over_time"),
        )
    )


def delivery_progress(ranked: DataFrame) -> DataFrame:
    delivery = F.col("leg_type") == "delivery"
    return ranked.groupBy("order_code").agg(
        _at(_s("new") & (F.col("rn_modified_desc") == 1) & F.col("State").isNull() & delivery,
            F.col("CreatedTime")).alias("createdtrip_datetime"),
        F.min(F.when((_s("onway") | _s("active")) & (F.col("rn_modified") == 1) & delivery,
                     F.col("ModifiedTime"))).alias("start_delivery_time"),
        _at(F.col("rn_status") == 1, F.col("Status")).alias("updated_status"),
    )


def return_transfer_times(ranked: DataFrame, requests: DataFrame) -> DataFrame:
    """Return-transfer start and end per order code, with its deadline.

    ``ranked`` must carry the per-request ``lead_created_time`` and
    ``confirmed_return_time``. The tier comes from the request owning the
    order code (the highest request id if several share it); a code that only
    a leg carries is owned by the request of that leg, i.e. of the event.
    """
    top = ranked.where(_s("handing_over") & (F.col("rn_modified_desc") == 1))
    confirmed = F.col("confirmed_return_time").isNotNull()
    owner = pick_per_key(
        requests.where(F.col("OrderCode").isNotNull())
        .select(F.col("OrderCode").alias("__code"), F.col("Id").alias("__rid"),
                service_tier("ServiceType").alias("__owner_tier")),
        ["__code"], ["__rid"])
    own_request = requests.select(F.col("Id").alias("__erid"),
                                  service_tier("ServiceType").alias("__event_tier"))
    out = top.select(
        "order_code", "ShipmentRequestId",
        F.when(confirmed, F.col("CreatedTime")).alias("start_transfer_time_to_return"),
        F.when(confirmed, F.col("lead_created_time")).alias("end_transfer_time_to_return"),
    ).join(owner, F.col("order_code") == F.col("__code"), "left") \
     .join(own_request, F.col("ShipmentRequestId") == F.col("__erid"), "left") \
     .withColumn("tier", F.when(F.col("__code").isNotNull(), F.col("__owner_tier"))
                 .otherwise(F.col("__event_tier")))
    return out.select(
        "order_code", "tier", "start_transfer_time_to_return", "end_transfer_time_to_return",
        sla.deadline(F.col("start_transfer_time_to_return"), F.col("tier"), sla.TRANSFER_BANDS)
        .alias("expected_transfer_time_to_return"),
    )


# ---------------------------------------------------------------------------
# Hub times
# ---------------------------------------------------------------------------

def sc_hub_inbound_outbound(events: DataFrame, since: dt.datetime = FACT_START) -> DataFrame:
    """First sorting-centre entry per request and the time the parcel moved on.

    The exit time is the smallest next-event time among the request's SC
    entries, where a missing next event counts as smallest and gives NULL.
    """
    e = request_windows(with_keys(events).where(F.col("ShipmentRequestId").isNotNull()))
    sc = ((F.col("status_key") == "handed_over") & F.lower("Note").contains("sc")
          & (F.col("CreatedTime") >= ts(since)))
    return (
        e.where(sc).groupBy(F.col("ShipmentRequestId").alias("request_id")).agg(
            F.min("ModifiedTime").alias("inbounded_sc_time"),
            F.max(F.col("lead_created_time").isNull()).alias("__open"),
            F.min("lead_created_time").alias("__lead"),
        )
        .select("request_id", "inbounded_sc_time",
                F.when(~F.col("__open"), F.col("__lead")).alias("outbounded_sc_time"))
    )


def request_hub_times(handovers: DataFrame, requests: DataFrame, since: dt.datetime = FACT_START) -> DataFrame:
    """When each parcel entered and left the sorting centre and the local hub, out and on its return.

    Times of the way out come from the first entries, those of the return from the
    latest one. Requests for which all times are NULL are left out, and requests
    without an order code have no local-hub times of a return.
    """
    at_sc, at_hub = (F.col("is_sc_hub") == F.lit(kind) for kind in (SC_HUB, LOCAL_HUB))
    failed = F.col("segment") == F.lit(SEGMENT_FAIL_RETURN)
    sent = at_sc & (F.col("created_time") >= ts(since))
    stay, latest = F.struct("created_time", "lead_created_time"), F.struct("created_time", "event_id")
    times = handovers.groupBy("request_id").agg(
        F.min_by("created_time", F.when(sent, F.struct("modified_time", "event_id"))).alias("sc_in"),
        F.max(F.when(sent, F.col("lead_created_time").isNull())).alias("sc_open"),
        F.min(F.when(sent, F.col("lead_created_time"))).alias("sc_out"),
        F.min(F.when(at_hub & failed, F.col("created_time"))).alias("hub_in"),
        F.max_by(stay, F.when(at_hub & F.col("confirmed_return_time").isNotNull(), latest)).alias("hub_return"),
        F.max_by(stay, F.when(at_sc & failed & F.col("min_created_time_by_sm").isNotNull(), latest))
        .alias("sc_return"))
    coded = requests.where("OrderCode is not null").select(F.col("Id").alias("__coded"))
    columns = {
        "inbounded_sc_time_for_send": F.col("sc_in"),
        "outbounded_time_sc_for_send": F.when(~F.col("sc_open"), F.col("sc_out")),
        "inbounded_time_for_send": F.col("hub_in"),
        "inbounded_time_for_return": F.when(F.col("__coded").isNotNull(), F.col("hub_return.created_time")),
        "outbounded_time_for_return": F.when(F.col("__coded").isNotNull(), F.col("hub_return.lead_created_time")),
        "inbounded_time_sc_for_return": F.col("sc_return.created_time"),
        "outbound_time_sc_for_return": F.col("sc_return.lead_created_time"),
    }
    return (times.join(coded, F.col("request_id") == F.col("__coded"), "left")
            .select("request_id", *(c.alias(name) for name, c in columns.items()))
            .dropna("all", subset=list(columns)))


def expected_delivery_time_from_hub(handovers: DataFrame) -> DataFrame:
    """Local-hub inbound time after a failed delivery, per request, and its deadline."""
    first = (
        handovers.where((F.col("is_sc_hub") == F.lit(LOCAL_HUB))
                        & (F.col("segment") == F.lit(SEGMENT_FAIL_RETURN)))
        .groupBy("request_id").agg(F.min("created_time").alias("inbounded_time_for_send"))
    )
    return first.withColumn(
        "expected_delivery_time",
        sla.deadline(F.col("inbounded_time_for_send"), None, sla.DELIVERY_FROM_HUB_BANDS))


def hub_dwell_time(handovers: DataFrame) -> DataFrame:
    """Hours parcels stay at each hub kind, per day of entry."""
    rows = handovers.where(
        (F.col("status_key") == "handed_over") & F.col("is_sc_hub").isNotNull()
        & F.col("lead_created_time").isNotNull()
    ).select(
        F.to_date("created_time").alias("day"),
        F.col("is_sc_hub").alias("hub"),
        hours_between("lead_created_time", "created_time").alias("dwell"),
    )
    return rows.groupBy("day", "hub").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("dwell").alias("avg_dwell_hours"),
        F.max("dwell").alias("max_dwell_hours"),
    )


# ---------------------------------------------------------------------------
# Deadlines
# ---------------------------------------------------------------------------

def expected_pickup_time(requests: DataFrame) -> DataFrame:
    tier = service_tier("ServiceType")
    return requests.select(
        F.col("Id").alias("request_id"),
        tier.alias("tier"),
        F.col("CreatedTime").alias("request_time"),
        sla.deadline(F.col("CreatedTime"), tier, sla.PICKUP_BANDS).alias("expected_pickup_time"),
    )


def pickup_based_deadlines(requests: DataFrame, events: DataFrame) -> DataFrame:
    tier = F.col("tier")
    t = F.col("picked_up_time")
    return (
        requests.where(F.col("OrderCode").isNotNull())
        .select(F.col("Id").alias("request_id"), F.col("OrderCode").alias("order_code"),
                service_tier("ServiceType").alias("tier"))
        .join(pickup_times(events), F.col("request_id") == F.col("__rid"), "left")
        .select(
            "request_id", "order_code", "tier", "picked_up_time",
            sla.deadline(t, tier, sla.DELIVERY_FROM_PICKUP_BANDS).alias("expected_delivery_rod_time"),
            sla.deadline(t, tier, sla.TRANSFER_BANDS).alias("expected_transfer_time_for_send"),
        )
    )


def sla_deadline_bands(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Every band rule applied to every logged event time (one row per event)."""
    req = requests.select(F.col("Id").alias("__rid"), service_tier("ServiceType").alias("tier"))
    # Replays are identical rows: a hash distinct over the three columns used
    # removes them without carrying the rest of the event.
    e = events.select("Id", "ShipmentRequestId", "CreatedTime").distinct() \
        .join(req, F.col("ShipmentRequestId") == F.col("__rid"), "inner")
    t, tier = F.col("CreatedTime"), F.col("tier")
    return e.select(
        F.col("Id").alias("event_id"),
        "tier",
        t.alias("t"),
        sla.deadline(t, tier, sla.PICKUP_BANDS).alias("pickup_deadline"),
        sla.deadline(t, tier, sla.DELIVERY_FROM_PICKUP_BANDS).alias("rod_deadline"),
        sla.deadline(t, tier, sla.TRANSFER_BANDS).alias("transfer_deadline"),
        sla.deadline(t, None, sla.DELIVERY_FROM_HUB_BANDS).alias("delivery_deadline"),
    )

