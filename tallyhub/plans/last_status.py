"""Last-status report: the current state of every parcel requested recently.

One row per order code (plus one per leg without an order code) for live
groups and requests created in the ``days`` before ``as_of``: the newest live
leg, its status label under the last-status rules, the selected rider, the
first completion, return and pickup, the in-transit flag, the 3PL carrier and
its assignment and pickup times, and the resolved sender.

Every lookup is reduced to one row per key before it is joined, so no lookup
can multiply spine rows; the spine itself is already one row per order code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.status_rules import RuleInputs, classify_status, last_status_rules
from tallyhub.functions.tiers import carrier_name
from tallyhub.operators.owners import resolve_sender
from tallyhub.plans import shipments as sh
from tallyhub.sources.sinks import run_dir, write_table
from tallyhub.sources.tables import Tables

# Column order of the report.
REPORT_COLUMNS = [
    "shipper_name", "customer_order_code", "status", "reason_send_unsuccess",
    "reason_pickup_unsuccessful", "partner_request_datetime", "complete_datetime",
    "return_datetime", "cod", "from_district", "to_district", "to_ward", "from_address",
    "to_address", "partner", "city", "row_no", "order_code", "receiver_primary_phone",
    "receiver_name", "sender_primary_phone", "picked_up_datetime", "rider_return",
    "sender_name", "sender_id", "shipped_time", "service_type", "weight", "value_goods",
    "store_name", "is_returnable", "no_delivery_attempt", "no_return_attempt",
    "package_description", "no_pickup_attempt", "pickup_city", "receiver_city", "pickup_ward",
    "last_updated_datetime", "is_on_transit", "package_quantity", "need_to_redelivery",
    "carrier_partner", "carrier_pickup_city", "carrier_delivery_city", "leg_id",
    "carrier_order_code", "is_3pl", "carrier_assign_datetime", "carrier_pickuped_datetime",
]


def last_status_report(groups: DataFrame, requests: DataFrame, legs: DataFrame,
                       trip_riders: DataFrame, users: DataFrame, events: DataFrame,
                       stores: DataFrame, as_of: dt.datetime | None = None,
                       days: int = sh.LAST_STATUS_DAYS, operator_name: str = "") -> DataFrame:
    """The 50-column last-status report as of ``as_of`` (default: now, local time).

    The ids of the reported rows are written to the shared folder first: every
    lookup then reads and aggregates only what belongs to them.
    """
    # Pick the newest leg per leg order code on narrow rows, then widen only
    # the kept rows with the group, request and leg columns.
    kept = sh.last_status_rows(
        groups.select("Id", "DataStatus"),
        requests.select("Id", "GroupShipmentId", "DataStatus", "CreatedTime", "OrderCode"),
        legs.select("Id", "ShipmentRequestId", "DataStatus", "OrderCode"),
        as_of, days,
    ).select(F.col("group_Id").alias("__k_group"), F.col("Id").alias("__k_req"),
             F.col("leg_Id").alias("__k_leg"), F.col("OrderCode").alias("__k_code"), "row_no")
    kept = write_table(kept, f"{run_dir(groups.sparkSession, 'last_status_report')}/kept")
    own_requests = requests.join(kept, F.col("Id") == F.col("__k_req"), "left_semi")
    # Pickup times come from other legs of the same request, so all of its legs stay.
    own_legs = legs.join(kept, F.col("ShipmentRequestId") == F.col("__k_req"), "left_semi")
    same_code_legs = legs.join(kept, F.col("OrderCode") == F.col("__k_code"), "left_semi")
    request_events = events.join(kept, F.col("ShipmentRequestId") == F.col("__k_req"), "left_semi")
    leg_events = events.join(own_legs.select(F.col("Id").alias("__own_leg")),
                             F.col("ShipmentId") == F.col("__own_leg"), "left_semi")
    wide_groups = groups.select(*[F.col(c).alias(f"group_{c}") for c in groups.columns])
    wide_legs = legs.select(*[F.col(c).alias(f"leg_{c}") for c in legs.columns])
    rows = (
        kept.drop("__k_code").join(requests, F.col("__k_req") == F.col("Id"), "inner")
        .join(wide_groups, F.col("__k_group") == F.col("group_Id"), "inner")
        .join(wide_legs, F.col("__k_leg") == F.col("leg_Id"), "left")
    )

    milestones = sh.leg_rider_milestones(own_legs, trip_riders, users, leg_events).select(
        F.col("leg_id").alias("__m_leg"), "rider_id", "complete_datetime", "return_datetime",
        "picked_up_datetime")
    names = users.select(F.col("Id").alias("__uid"), F.col("Name").alias("rider_name"))
    transit = sh.in_transit_flag(own_requests, request_events).select(
        F.col("request_id").alias("__t_req"), "is_on_transit")
    store = stores.select(F.col("Id").alias("__store_id"), F.col("Name").alias("store_name"),
                          F.col("City").alias("store_city"))
    since = F.timestamp_add("DAY", F.lit(-days), sh.ts(as_of))
    carrier = sh.carrier_milestones(events, same_code_legs, since, with_return=False).select(
        F.col("order_code").alias("__c_code"), F.col("assign_time").alias("carrier_assign"),
        F.col("pickup_time").alias("carrier_pickup"))
    senders = resolve_sender(groups, users).select(
        F.col("group_id").alias("__g"), F.col("sender_id").alias("resolved_sender_id"),
        F.col("sender_name").alias("resolved_sender_name"))

    j = (
        rows.join(milestones, F.col("leg_Id") == F.col("__m_leg"), "left")
        .join(names, F.col("rider_id") == F.col("__uid"), "left")
        .join(transit, F.col("Id") == F.col("__t_req"), "left")
        .join(store, F.col("StoreId") == F.col("__store_id"), "left")
        .join(carrier, F.col("OrderCode") == F.col("__c_code"), "left")
        .join(senders, F.col("group_Id") == F.col("__g"), "left")
    )
    is_3pl = F.col("carrier_assign").isNotNull()
    label = classify_status(last_status_rules(operator_name), RuleInputs())
    last_updated = (F.when(F.col("leg_ModifiedTime").isNull(), F.col("ModifiedTime"))
                    .when(F.col("ModifiedTime") > F.col("leg_ModifiedTime"), F.col("ModifiedTime"))
                    .otherwise(F.col("leg_ModifiedTime")))
    return j.select(
        F.col("rider_name").alias("shipper_name"),
        F.col("CustomerOrderCode").alias("customer_order_code"),
        label.alias("status"),
        F.col("leg_ReasonSendUnsuccess").alias("reason_send_unsuccess"),
        F.col("leg_ReasonPickupUnsuccessful").alias("reason_pickup_unsuccessful"),
        F.col("CreatedTime").alias("partner_request_datetime"),
        "complete_datetime",
        "return_datetime",
        F.col("COD").alias("cod"),
        F.col("PickupDistrict").alias("from_district"),
        F.col("ReceiverDistrict").alias("to_district"),
        F.col("ReceiverWard").alias("to_ward"),
        F.col("PickupRawAddress").alias("from_address"),
        F.col("ReceiverRawAddress").alias("to_address"),
        F.col("group_Partner").alias("partner"),
        F.col("PickupCity").alias("city"),
        "row_no",
        F.col("OrderCode").alias("order_code"),
        F.col("ReceiverPrimaryPhone").alias("receiver_primary_phone"),
        F.col("ReceiverName").alias("receiver_name"),
        F.col("group_SenderPrimaryPhone").alias("sender_primary_phone"),
        "picked_up_datetime",
        F.col("rider_name").alias("rider_return"),
        F.col("resolved_sender_name").alias("sender_name"),
        F.col("resolved_sender_id").alias("sender_id"),
        F.col("ShippedTime").alias("shipped_time"),
        F.col("ServiceType").alias("service_type"),
        F.col("Weight").alias("weight"),
        F.coalesce("ValueManifest", "ValueGoods").alias("value_goods"),
        "store_name",
        F.col("IsReturnable").alias("is_returnable"),
        F.col("NoDeliveryAttempt").alias("no_delivery_attempt"),
        F.col("NoReturnAttempt").alias("no_return_attempt"),
        F.col("PackageDescription").alias("package_description"),
        F.col("NoPickupAttempt").alias("no_pickup_attempt"),
        F.col("PickupCity").alias("pickup_city"),
        F.col("ReceiverCity").alias("receiver_city"),
        F.col("PickupWard").alias("pickup_ward"),
        last_updated.alias("last_updated_datetime"),
        F.coalesce("is_on_transit", F.lit(0)).cast("int").alias("is_on_transit"),
        F.col("PackageQuantity").alias("package_quantity"),
        F.when(F.col("NeedToReDelivery") == 1, F.lit("YES")).otherwise(F.lit("NO"))
        .alias("need_to_redelivery"),
        F.when(is_3pl, carrier_name(F.col("rider_name"))).alias("carrier_partner"),
        F.when(is_3pl, F.col("store_city")).alias("carrier_pickup_city"),
        F.when(is_3pl, F.col("ReceiverCity")).alias("carrier_delivery_city"),
        F.col("leg_Id").alias("leg_id"),
        F.col("leg_TrackingNumberId").alias("carrier_order_code"),
        F.when(is_3pl, F.lit(1)).cast("int").alias("is_3pl"),
        F.col("carrier_assign").alias("carrier_assign_datetime"),
        F.col("carrier_pickup").alias("carrier_pickuped_datetime"),
    )


# Report instant of the packaged job, fixed so reruns are reproducible.
DEFAULT_AS_OF = dt.datetime(2023, 7, 1)


def last_status_report_job(spark: SparkSession, root: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return last_status_report(t.request_groups(), t.shipment_requests(), t.shipment_legs(),
                              t.trip_riders(), t.app_users(), t.tracking_events(),
                              t.partner_stores(), as_of)
