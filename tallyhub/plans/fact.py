"""Accumulating shipment fact: one row per order code since the start date.

The build joins the request-to-leg spine (after the business filters) with
lookups that are each reduced to one row per key first:

* per order code, one aggregation over the ranked event view gives every
  milestone (failures, deliveries, pickups, returns, handovers, latest status);
* per order code, one aggregation over the 3PL events gives the carrier's
  assignment, pickup and return times and its latest status;
* per request, one aggregation over the hub handovers gives sorting-centre and
  local-hub entry and exit times;
* per leg, the closing time and cancellation/compensation times;
* riders, users and stores are small key lookups.

The rows are then reduced to one per order code (customer code first, see
:func:`tallyhub.plans.shipments.dedup_fact_rows`) and the five SLA deadlines
are derived. :func:`refresh_fact` merges a build into the fact table, writing
a new snapshot version each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions import sla
from tallyhub.functions.status_rules import RuleInputs, classify_status, tracking_rules
from tallyhub.functions.tiers import carrier_name, service_tier
from tallyhub.operators import events as ev
from tallyhub.operators.merge import upsert
from tallyhub.plans import shipments as sh
from tallyhub.sources.sinks import checkpoint, run_dir, write_table
from tallyhub.sources.snapshots import SnapshotTable
from tallyhub.sources.tables import Tables, norm_key

# Fact table columns in table order (the merge key is ma_package_).
FACT_COLUMNS = [
    "shipper_name", "PartnerName", "City", "ma_package_khach_hang", "ma_package_",
    "partner_request_datetime", "ngay_gan_don", "delivery_fail_datetime", "delivery_fail_reason",
    "delivered_datetime", "createdtrip_datetime", "assigntrip_datetime", "status",
    "sm_table_state", "sm_table_status", "IsReturnable", "PickupDistrict", "PickupWard",
    "PickupRawAddress", "ReceiverDistrict", "ReceiverRawAddress", "ReceiverWard",
    "service_express", "ShippedTime", "COD", "Weight", "SenderName", "Picked_up_datetime",
    "Picked_up_Shipper", "Pickup_unsuccess_datetime", "Pickup_last_failattempt_datetime",
    "NoDeliveryAttempt", "NoPickupAttempt", "ReceiverCity", "inbounded_time_for_return",
    "outbounded_time_for_return", "pickupfailed_datetime", "Pickup_pre_last_failattempt_datetime",
    "ReasonPickUpUnsuccessful", "store_name", "Returned_datetime", "Canceled_datetime",
    "Compensation_datetime", "PU_Inbound_DateTime", "PU_Inbound_Note", "ShipmentId",
    "Pickup_Store", "Delivery_Store", "Last_updated_datetime", "sr_state", "sr_status",
    "closed_time", "shipmentrequestid", "send_handing_over_time", "send_handed_over_time",
    "start_returning_time", "completed_returned_time", "completed_delivery_time",
    "start_delivery_time", "second_attemp_delivery_time", "max_handing_over_time",
    "start_transfer_time_to_return", "end_transfer_time_to_return",
    "inbounded_time_sc_for_return", "outbound_time_sc_for_return", "inbounded_sc_time_for_send",
    "outbounded_time_sc_for_send", "inbounded_time_for_send", "expected_pickup_time",
    "expected_delivery_rod_time", "expected_transfer_time_for_send",
    "expected_transfer_time_to_return", "expected_delivery_time", "sku_code", "updated_status",
    "PackageQuantity", "PackageDescription", "SenderPrimaryPhone", "ReceiverPrimaryPhone",
    "ReceiverName", "partner_3pl", "pickup_city_3pl", "delivery_city_3pl", "ordercode_3pl",
    "Is3Pls", "assign_datetime_3pl", "pickuped_datetime_3pl", "returned_datetime_3pl",
    "raw_status_3pl", "status_3pl", "sender_id", "partner_id",
]
FACT_KEY = "ma_package_"


def _s(key: str) -> Column:
    return F.col("status_key") == key


def _at(cond: Column, value: Column) -> Column:
    return F.max(F.when(cond, value))


def _earliest(cond: Column, value: Column, order: list[str]) -> Column:
    return F.min_by(value, F.when(cond, F.struct(*[F.col(c) for c in order])))


def _latest(cond: Column, value: Column, order: list[str]) -> Column:
    return F.max_by(value, F.when(cond, F.struct(*[F.col(c) for c in order])))


def order_milestones(ranked: DataFrame) -> DataFrame:
    """Every ranked-view milestone of the fact, one row per order code.

    "Rank" picks read a precomputed rank, so an event that holds the rank but
    fails another condition gives NULL; "earliest"/"latest" picks filter first
    and then order. Picks that match several events take the earliest.
    """
    top = F.col("rn_modified_desc") == 1
    first = F.col("rn_modified") == 1
    delivery = F.col("leg_type") == "delivery"
    ret_leg = F.col("leg_type") == "return"
    return_confirmed = F.col("confirmed_return_time").isNotNull()
    local_hub = ev.hub_kind(F.col("status_key"), F.col("Note")) == F.lit(ev.LOCAL_HUB)
    return ranked.groupBy(F.col("order_code").alias("__o_code")).agg(
        _at(_s("sendunsuccessful") & top, F.col("CreatedTime")).alias("delivery_fail_datetime"),
        _at(_s("sendunsuccessful") & top, F.col("ReasonSendUnsuccess")).alias("delivery_fail_reason"),
        _at(_s("completed") & F.col("State").isNull() & (F.col("rn_completed") == 1),
            F.col("CreatedTime")).alias("delivered_datetime"),
        _at(_s("new") & F.col("State").isNull() & delivery & top,
            F.col("CreatedTime")).alias("createdtrip_datetime"),
        _at(_s("pickuped") & top, F.col("CreatedTime")).alias("Picked_up_datetime"),
        _at(_s("pickuped") & top, F.col("ShipperId")).alias("__picked_up_shipper_id"),
        _at(_s("pickupunsuccessful") & top, F.col("CreatedTime")).alias("Pickup_unsuccess_datetime"),
        _latest(_s("handed_over") & local_hub & return_confirmed,
                F.struct("CreatedTime", "lead_created_time"), ["CreatedTime", "Id"])
        .alias("__return_inbound"),
        _at(_s("handing_over") & top, F.col("ModifiedTime")).alias("max_handing_over_time"),
        F.max(F.when((F.col("state_key") == "pickupfailed") & top, F.col("CreatedTime")))
        .alias("pickupfailed_datetime"),
        _at(_s("pickupunsuccessful") & top, F.col("ReasonPickUpUnsuccessful"))
        .alias("ReasonPickUpUnsuccessful"),
        F.min(F.when(_s("returned") & (F.col("Note") == F.lit(ev.RETURN_SUCCEEDED_NOTE)),
                     F.col("CreatedTime"))).alias("Returned_datetime"),
        _earliest(F.col("state_key") == "storagetodelivery",
                  F.struct("CreatedTime", "Note"), ["CreatedTime", "Id"]).alias("__pu_inbound"),
        _at(_s("handing_over") & first, F.col("CreatedTime")).alias("send_handing_over_time"),
        _at(_s("handed_over") & first, F.col("CreatedTime")).alias("send_handed_over_time"),
        _at(_s("returning") & ret_leg & top, F.col("ModifiedTime")).alias("start_returning_time"),
        _at(_s("returned") & ret_leg & first, F.col("ModifiedTime")).alias("completed_returned_time"),
        F.min(F.when((_s("onway") | _s("active")) & delivery & first, F.col("ModifiedTime")))
        .alias("start_delivery_time"),
        _at(_s("sendunsuccessful") & (F.col("rn_modified") == 2), F.col("ModifiedTime"))
        .alias("second_attemp_delivery_time"),
        _at(F.col("rn_status") == 1, F.col("Status")).alias("updated_status"),
        _at(_s("handing_over") & top & return_confirmed, F.col("CreatedTime"))
        .alias("start_transfer_time_to_return"),
        _at(_s("handing_over") & top & return_confirmed, F.col("lead_created_time"))
        .alias("end_transfer_time_to_return"),
    )


def request_hub_times(handovers: DataFrame, since: dt.datetime = sh.FACT_START) -> DataFrame:
    """Sorting-centre and local-hub entry and exit times, one row per request."""
    sc = F.col("is_sc_hub") == F.lit(ev.SC_HUB)
    local = F.col("is_sc_hub") == F.lit(ev.LOCAL_HUB)
    fail_seg = F.col("segment") == F.lit(ev.SEGMENT_FAIL_RETURN)
    sc_send = sc & (F.col("created_time") > sh.ts(since))
    lead_null_first = [F.col("lead_created_time").isNotNull(), F.col("lead_created_time"),
                       F.col("event_id")]
    return handovers.groupBy(F.col("request_id").alias("__h_req")).agg(
        F.min_by(F.col("created_time"),
                 F.when(sc_send, F.struct(F.col("modified_time"), F.col("event_id"))))
        .alias("inbounded_sc_time_for_send"),
        F.min_by(F.col("lead_created_time"), F.when(sc_send, F.struct(*lead_null_first)))
        .alias("outbounded_time_sc_for_send"),
        F.min(F.when(local & fail_seg, F.col("created_time"))).alias("inbounded_time_for_send"),
        F.max_by(F.struct("created_time", "lead_created_time"),
                 F.when(sc & fail_seg & F.col("min_created_time_by_sm").isNotNull(),
                        F.struct("created_time", "event_id"))).alias("__sc_return"),
    )


def carrier_summary(events: DataFrame, legs: DataFrame, status_map: DataFrame,
                    since: dt.datetime = sh.FACT_START) -> DataFrame:
    """3PL assignment, pickup, return and latest status per order code, in one pass."""
    e = sh.carrier_events(events, legs, sh.ts(since))
    s = F.col("status_key")
    per_order = e.groupBy(F.col("order_code").alias("__c_code")).agg(
        F.min(F.when(s.isin("active", "3pls_picking"), F.col("CreatedTime"))).alias("assign_datetime_3pl"),
        F.min(F.when(s == "pickuped", F.col("CreatedTime"))).alias("pickuped_datetime_3pl"),
        F.min(F.when(s == "returned", F.col("CreatedTime"))).alias("returned_datetime_3pl"),
        F.max_by(F.struct("Status", "status_key"), F.col("Id")).alias("__last"),
    )
    labels = status_map.groupBy(norm_key("ts_status").alias("__map_key")) \
                       .agg(F.min("status_3pl").alias("status_3pl"))
    return per_order.join(labels, F.col("__last.status_key") == F.col("__map_key"), "left") \
                    .withColumn("raw_status_3pl", F.col("__last.Status")) \
                    .drop("__last", "__map_key")


def leg_log_times(events: DataFrame, cancel_by_request: bool = False) -> DataFrame:
    """Per leg: closing time, and the cancellation and compensation times.

    Existing fact tables match cancellation and compensation events on the
    event's request id against the *leg* id; that is kept by default so a
    refresh stays comparable with them.
    With ``cancel_by_request`` they are matched on the request instead (then
    the key is the request id).
    """
    closed = sh.closed_time_per_leg(events).select(F.col("leg_id").alias("__l_leg"),
                                                   "closed_time")
    cancel = (
        events.where(F.col("ShipmentRequestId").isNotNull()
                     & ((norm_key("Status") == "canceled") | (norm_key("State") == "compensation")))
        .groupBy(F.col("ShipmentRequestId").alias("__x_key"))
        .agg(F.min(F.when(norm_key("Status") == "canceled", F.col("CreatedTime")))
             .alias("Canceled_datetime"),
             F.min(F.when(norm_key("State") == "compensation", F.col("CreatedTime")))
             .alias("Compensation_datetime"))
    )
    return closed, cancel


def shipment_fact(groups: DataFrame, requests: DataFrame, legs: DataFrame,
                  trip_riders: DataFrame, users: DataFrame, events: DataFrame,
                  stores: DataFrame, status_map: DataFrame, start: dt.datetime = sh.FACT_START,
                  excluded_partners: tuple[int, ...] = sh.EXCLUDED_PARTNERS,
                  as_of: dt.datetime | None = None, cancel_by_request: bool = False,
                  operator_name: str = "") -> DataFrame:
    """Build the fact: one row per ``ma_package_``, 92 columns.

    With ``as_of`` the build sees only rows created by that instant, which
    rebuilds the fact as it stood then.
    """
    if as_of is not None:
        cut = sh.ts(as_of)
        requests = requests.where(F.col("CreatedTime") <= cut)
        legs = legs.where(F.col("CreatedTime") <= cut)
        events = events.where(F.col("CreatedTime") <= cut)

    # Choose the surviving (request, leg) row of each order code on a narrow
    # spine first, so neither the de-duplication nor the lookups carry rows that
    # are dropped. Requests without a group leave before that, so none displaces
    # another. The spine keeps the keys of all lookups: every lookup by another
    # key moves the rows again, so the request's many columns are joined last.
    keys = ["OrderCode", "GroupShipmentId", "StoreId", "PickupStoreId", "DeliveryStoreId"]
    grouped = requests.join(groups.select(F.col("Id").alias("__group")),
                            F.col("GroupShipmentId") == F.col("__group"), "left_semi")
    narrow = sh.fact_spine_rows(
        grouped.select("Id", "CreatedTime", "PartnerId", "DataStatus", "Status", *keys),
        legs.select("Id", "ShipmentRequestId", "DataStatus", "OrderCode", "CreatedTime",
                    "CustomerOrderCode", "GroupShipmentId"),
        start, excluded_partners)
    kept = ["Id", "leg_Id", "leg_GroupShipmentId", "ma_package_", *keys]
    winners = sh.dedup_fact_rows(
        narrow.select("CreatedTime", "leg_CreatedTime", "leg_CustomerOrderCode", *kept),
        [*kept, "last_updated_datetime"])
    leg_rows = legs.select(F.col("Id").alias("__leg"), *[
        F.col(c).alias(f"leg_{c}") for c in legs.columns if c not in ("Id", "GroupShipmentId")])
    request_rows = requests.select(F.col("Id").alias("__request"), *[
        c for c in requests.columns if c not in ("Id", *keys)])
    grp = groups.select(F.col("Id").alias("__g_id"), F.col("Partner").alias("PartnerName"),
                        F.col("SenderPrimaryPhone").alias("SenderPrimaryPhone"),
                        F.col("SenderName").alias("SenderName"),
                        F.col("SenderId").alias("sender_id"))
    riders = sh.selected_riders(trip_riders, users).select(
        F.col("trip_id").alias("__trip"), F.col("rider_name").alias("shipper_name"))
    user_names = users.select(F.col("Id").alias("__u2"), F.col("Name").alias("Picked_up_Shipper"))

    def store_lookup(prefix: str) -> DataFrame:
        return stores.select(F.col("Id").alias(f"__{prefix}_id"),
                             F.col("Name").alias(f"__{prefix}_name"),
                             F.col("City").alias(f"__{prefix}_city"))

    # The ranked view and the hub handovers share one shuffle of the log.
    log = ev.shared_by_request(ev.with_leg_codes(events.select(
        "Id", "ShipmentId", "ShipmentRequestId", "ShipperId", "CreatedTime", "ModifiedTime", "Status", "State",
        "Note", "ReasonSendUnsuccess", "ReasonPickUpUnsuccessful"), legs).drop("ShipmentId"))
    ranked = ev.ranked_coded_events(log, requests, legs, with_request_windows=True)
    milestones = order_milestones(ranked)
    hubs = request_hub_times(ev.hub_handovers(log))
    carrier = carrier_summary(events, legs, status_map)
    closed, cancel = leg_log_times(events)
    cancel_key = F.col("Id") if cancel_by_request else F.col("leg_Id")

    # Lookups that add little come first, as later ones move what they added.
    j = (
        winners.join(store_lookup("pt"), F.col("PickupStoreId") == F.col("__pt_id"), "left")
        .join(store_lookup("pt2"), F.col("DeliveryStoreId") == F.col("__pt2_id"), "left")
        .join(store_lookup("ps"), F.col("StoreId") == F.col("__ps_id"), "left")
        .join(riders, F.col("leg_GroupShipmentId") == F.col("__trip"), "left")
        .join(leg_rows, F.col("leg_Id") == F.col("__leg"), "left")
        .join(closed, F.col("leg_Id") == F.col("__l_leg"), "left")
        .join(cancel, cancel_key == F.col("__x_key"), "left")
        .join(grp, F.col("GroupShipmentId") == F.col("__g_id"), "inner")
        .join(carrier, F.col("OrderCode") == F.col("__c_code"), "left")
        .join(milestones, F.col("OrderCode") == F.col("__o_code"), "left")
        .join(user_names, F.col("__picked_up_shipper_id") == F.col("__u2"), "left")
        .join(hubs, F.col("Id") == F.col("__h_req"), "left")
        .join(request_rows, F.col("Id") == F.col("__request"), "inner")
    )

    tier = service_tier("ServiceType")
    is_3pl = F.col("assign_datetime_3pl").isNotNull()
    rows = j.select(
        "*",
        tier.alias("service_express"),
        classify_status(tracking_rules(operator_name), RuleInputs()).alias("__label"),
    )
    one = rows
    t_pick = F.col("Picked_up_datetime")
    t_ret = F.col("start_transfer_time_to_return")
    out = one.select(
        "shipper_name",
        "PartnerName",
        F.when(F.col("PickupCity").isNotNull(), F.col("PickupCity"))
        .otherwise(F.col("ReceiverCity")).alias("City"),
        F.col("CustomerOrderCode").alias("ma_package_khach_hang"),
        "ma_package_",
        F.coalesce("CreatedTime", "leg_CreatedTime").alias("partner_request_datetime"),
        F.col("leg_CreatedTime").alias("ngay_gan_don"),
        "delivery_fail_datetime", "delivery_fail_reason", "delivered_datetime",
        "createdtrip_datetime",
        F.col("leg_CreatedTime").alias("assigntrip_datetime"),
        F.col("__label").alias("status"),
        F.col("leg_State").alias("sm_table_state"),
        F.col("leg_Status").alias("sm_table_status"),
        "IsReturnable", "PickupDistrict", "PickupWard", "PickupRawAddress", "ReceiverDistrict",
        "ReceiverRawAddress", "ReceiverWard", "service_express", "ShippedTime", "COD", "Weight",
        "SenderName", "Picked_up_datetime", "Picked_up_Shipper", "Pickup_unsuccess_datetime",
        F.col("LastPickupAttemptDateTime").alias("Pickup_last_failattempt_datetime"),
        "NoDeliveryAttempt", "NoPickupAttempt", "ReceiverCity",
        F.col("__return_inbound.CreatedTime").alias("inbounded_time_for_return"),
        F.col("__return_inbound.lead_created_time").alias("outbounded_time_for_return"),
        "pickupfailed_datetime",
        F.col("Pickup_unsuccess_datetime").alias("Pickup_pre_last_failattempt_datetime"),
        "ReasonPickUpUnsuccessful",
        F.col("__ps_name").alias("store_name"),
        "Returned_datetime", "Canceled_datetime", "Compensation_datetime",
        F.col("__pu_inbound.CreatedTime").alias("PU_Inbound_DateTime"),
        F.col("__pu_inbound.Note").alias("PU_Inbound_Note"),
        F.col("Id").alias("ShipmentId"),
        F.col("__pt_name").alias("Pickup_Store"),
        F.col("__pt2_name").alias("Delivery_Store"),
        F.col("last_updated_datetime").alias("Last_updated_datetime"),
        F.col("State").alias("sr_state"),
        F.col("Status").alias("sr_status"),
        "closed_time",
        F.col("Id").alias("shipmentrequestid"),
        "send_handing_over_time", "send_handed_over_time", "start_returning_time",
        "completed_returned_time",
        F.col("delivered_datetime").alias("completed_delivery_time"),
        "start_delivery_time", "second_attemp_delivery_time", "max_handing_over_time",
        "start_transfer_time_to_return", "end_transfer_time_to_return",
        F.col("__sc_return.created_time").alias("inbounded_time_sc_for_return"),
        F.col("__sc_return.lead_created_time").alias("outbound_time_sc_for_return"),
        "inbounded_sc_time_for_send", "outbounded_time_sc_for_send", "inbounded_time_for_send",
        sla.deadline(F.col("CreatedTime"), F.col("service_express"), sla.PICKUP_BANDS)
        .alias("expected_pickup_time"),
        sla.deadline(t_pick, F.col("service_express"), sla.DELIVERY_FROM_PICKUP_BANDS)
        .alias("expected_delivery_rod_time"),
        sla.deadline(t_pick, F.col("service_express"), sla.TRANSFER_BANDS)
        .alias("expected_transfer_time_for_send"),
        sla.deadline(t_ret, F.col("service_express"), sla.TRANSFER_BANDS)
        .alias("expected_transfer_time_to_return"),
        sla.deadline(F.col("inbounded_time_for_send"), None, sla.DELIVERY_FROM_HUB_BANDS)
        .alias("expected_delivery_time"),
        F.col("MasterCode").alias("sku_code"),
        "updated_status", "PackageQuantity", "PackageDescription", "SenderPrimaryPhone",
        "ReceiverPrimaryPhone", "ReceiverName",
        F.when(is_3pl, carrier_name(F.col("shipper_name"))).alias("partner_3pl"),
        F.when(is_3pl, F.col("__ps_city")).alias("pickup_city_3pl"),
        F.when(is_3pl, F.col("ReceiverCity")).alias("delivery_city_3pl"),
        F.col("leg_TrackingNumberId").alias("ordercode_3pl"),
        F.when(is_3pl, F.lit(1)).cast("int").alias("Is3Pls"),
        "assign_datetime_3pl", "pickuped_datetime_3pl", "returned_datetime_3pl",
        "raw_status_3pl", "status_3pl", "sender_id",
        F.col("PartnerId").alias("partner_id"),
    )
    return out.select(*FACT_COLUMNS)


def fact_coverage(groups: DataFrame, requests: DataFrame, legs: DataFrame, start: dt.datetime = sh.FACT_START,
                  excluded_partners: tuple[int, ...] = sh.EXCLUDED_PARTNERS) -> DataFrame:
    """Every request with its ``outcome``: ``in_fact``, or the first rule that keeps it out of the fact.

    The rules are tried in the order of the cases below. The rows left after
    the customer codes are written once, as they are read both for the
    requests that got so far and for the choice among equal order codes.
    """
    group_ids = groups.select(F.col("Id").alias("__group")).distinct()
    narrow = requests.select("Id", "GroupShipmentId", "CreatedTime", "PartnerId", "DataStatus", "Status", "OrderCode")
    spine = sh.fact_spine_rows(
        narrow.join(group_ids, F.col("GroupShipmentId") == F.col("__group"), "left_semi"),
        legs.select("Id", "ShipmentRequestId", "DataStatus", "OrderCode", "CreatedTime", "CustomerOrderCode"),
        start, excluded_partners)
    left_over = checkpoint(sh.newest_per_customer_code(spine).select(
        "Id", "leg_Id", "ma_package_", "last_updated_datetime"))
    in_fact = sh.newest_per_package(left_over).select("Id", F.lit(True).alias("in_fact"))
    reached = (left_over.select("Id", F.lit(False).alias("in_fact")).unionByName(in_fact)
               .groupBy(F.col("Id").alias("__reached")).agg(F.max("in_fact").alias("in_fact")))
    with_legs = legs.groupBy(F.col("ShipmentRequestId").alias("__request")).agg(F.max(sh.live()).alias("any_live"))

    def fails(rule: Column) -> Column:
        return ~F.coalesce(rule, F.lit(False))

    outcome = (
        F.when(F.col("__group").isNull(), "no_group")
        .when(fails(~F.col("PartnerId").isin(*excluded_partners)), "excluded_partner")
        .when(fails(sh.live()), "deleted")
        .when(fails(norm_key("Status") != "wrongrequest"), "wrong_request")
        .when(fails(F.col("CreatedTime") >= sh.ts(start)), "before_start")
        .when(~F.col("any_live"), "legs_deleted")
        .when(F.col("in_fact").isNull(), "shared_customer_code")
        .when(~F.col("in_fact"), "shared_order_code")
        .otherwise("in_fact")
    )
    return (
        narrow.join(group_ids, F.col("GroupShipmentId") == F.col("__group"), "left")
        .join(with_legs, F.col("Id") == F.col("__request"), "left")
        .join(reached, F.col("Id") == F.col("__reached"), "left")
        .select(F.col("Id").alias("request_id"), F.col("OrderCode").alias("order_code"), outcome.alias("outcome"))
    )


def shipment_fact_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fact_coverage(t.request_groups(), t.shipment_requests(), t.shipment_legs())


def shipment_fact_from_tables(t: Tables, **kw) -> DataFrame:
    return shipment_fact(t.request_groups(), t.shipment_requests(), t.shipment_legs(),
                         t.trip_riders(), t.app_users(), t.tracking_events(), t.partner_stores(),
                         t.carrier_status_map(), **kw)


def shipment_fact_build_job(spark: SparkSession, root: str) -> DataFrame:
    return shipment_fact_from_tables(Tables(spark, root))


# ---------------------------------------------------------------------------
# The fact table and its refresh
# ---------------------------------------------------------------------------

def stored_build(spark: SparkSession, fresh: DataFrame, fact_dir: str, run_id: str) -> DataFrame:
    """The build of the refresh ``run_id``, kept beside the fact table's versions.

    The first call computes and stores ``fresh``. A refresh that stopped later
    than that finds its build here when it runs again, so it neither repeats
    the work nor mixes in rows that came after its start.
    """
    builds = SnapshotTable(spark, f"{fact_dir.rstrip('/')}/_builds")
    done = builds.version_with_tag(run_id)
    return builds.read(fresh.schema, builds.write_next(fresh, run_id) if done is None else done)


def refresh_fact(spark: SparkSession, fresh: DataFrame, fact_dir: str,
                 key: str = FACT_KEY, run_id: str | None = None) -> DataFrame:
    """Merge ``fresh`` into the fact table at ``fact_dir`` as a new version.

    The first run, with no committed version, is the initial load. Rows of
    ``fresh`` replace rows with the same key in every column, new keys are
    inserted and keys missing from ``fresh`` stay. Each run writes a new
    version and never the one it reads; a run that stopped before its commit
    left a folder readers ignore. Returns the table as written.

    ``run_id`` names the refresh and is committed with its version. A rerun
    with the same id, after a stop at any point, merges nothing twice: if the
    version is there, it is returned as it is. If only the build was finished
    (see :func:`stored_build`), the rerun merges that build.
    """
    table = SnapshotTable(spark, fact_dir)
    done = table.version_with_tag(run_id) if run_id else None
    if done is not None:
        return table.read(fresh.schema, done)
    # Materialise the build once in the shared folder: the key check and the
    # write then read it instead of recomputing every join.
    folder = run_dir(spark, "fact_refresh")
    fresh = stored_build(spark, fresh, fact_dir, run_id) if run_id else write_table(fresh, f"{folder}/build")
    target = table.read(fresh.schema)
    if target is not None:
        # Most rows are replaced. The others are found by their keys alone, so that
        # the replaced ones are not moved with all their columns.
        fresh_keys = fresh.select(F.col(key).alias("__fresh"))
        others = write_table(
            target.select(F.col(key).alias("__other")).join(fresh_keys, F.col("__other") == F.col("__fresh"), "left_anti")
            .distinct(), f"{folder}/others")
        target = target.join(others, F.col(key).eqNullSafe(F.col("__other")), "left_semi")
    merged = upsert(target, fresh, key)
    version = table.write_next(merged, run_id)
    return table.read(fresh.schema, version)


def refresh_fact_job(spark: SparkSession, root: str, fact_dir: str) -> DataFrame:
    """Build the fact from the tables under ``root`` and merge it into ``fact_dir``."""
    return refresh_fact(spark, shipment_fact_from_tables(Tables(spark, root)), fact_dir)


# ---------------------------------------------------------------------------
# SLA performance from the fact
# ---------------------------------------------------------------------------

# (name, actual time column, deadline column) of each measured milestone.
SLA_MILESTONES = (
    ("pickups", "Picked_up_datetime", "expected_pickup_time"),
    ("deliveries", "delivered_datetime", "expected_delivery_rod_time"),
    ("transfers", "send_handed_over_time", "expected_transfer_time_for_send"),
)


def sla_breach_summary(fact_rows: DataFrame) -> DataFrame:
    """Per request month and service tier: orders, and for each milestone how
    many had both a time and a deadline and how many of those were late.

    One aggregation over the fact, combined map-side; the rate is late over
    measured (NULL when nothing was measured).
    """
    aggs = [F.count(F.lit(1)).alias("orders")]
    rates = []
    for name, actual, due in SLA_MILESTONES:
        measured = F.col(actual).isNotNull() & F.col(due).isNotNull()
        aggs.append(F.count(F.when(measured, F.lit(1))).alias(f"{name}_measured"))
        aggs.append(F.count(F.when(measured & (F.col(actual) > F.col(due)), F.lit(1)))
                    .alias(f"{name}_late"))
        rates.append(F.try_divide(F.col(f"{name}_late").cast("double"),
                                  F.col(f"{name}_measured").cast("double"))
                     .alias(f"{name}_late_rate"))
    return (
        fact_rows.groupBy(F.date_format("partner_request_datetime", "yyyy-MM").alias("month"),
                          F.col("service_express").alias("tier"))
        .agg(*aggs)
        .select("*", *rates)
    )


def sla_breach_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sla_breach_summary(shipment_fact_from_tables(Tables(spark, root)))
