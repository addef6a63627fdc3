"""Explicit schemas of the raw tables.

Reading with an explicit schema keeps types stable across shards (a ``yyyyMMdd``
shard string is never inferred as a number) and lets Parquet prune nested
fields that a report does not need.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOTALS = _struct(
    ("visits", L),
    ("pageviews", L),
    ("bounces", L),
    ("transactions", L),
    ("totalTransactionRevenue", L),
)
TRAFFIC_SOURCE = _struct(("source", S), ("medium", S))
PRODUCT = _struct(
    ("productSKU", S),
    ("v2ProductName", S),
    ("v2ProductCategory", S),
    ("productQuantity", L),
    ("productRevenue", L),
    ("productPrice", L),
)
HIT = _struct(
    ("hitNumber", L),
    ("type", S),
    ("eCommerceAction", _struct(("action_type", S))),
    ("product", T.ArrayType(PRODUCT, True)),
)

WEB_SESSIONS = _struct(
    ("date", S),
    ("fullVisitorId", S),
    ("visitId", L),
    ("visitNumber", L),
    ("visitStartTime", L),
    ("channelGrouping", S),
    ("totals", TOTALS),
    ("trafficSource", TRAFFIC_SOURCE),
    ("hits", T.ArrayType(HIT, True)),
)

# Session-level reports never look inside hits: reading this narrower schema
# lets the Parquet reader skip the nested hit and product columns entirely.
WEB_SESSIONS_TOTALS = _struct(
    ("date", S),
    ("fullVisitorId", S),
    ("visitId", L),
    ("visitNumber", L),
    ("visitStartTime", L),
    ("channelGrouping", S),
    ("totals", TOTALS),
    ("trafficSource", TRAFFIC_SOURCE),
)

REQUEST_GROUPS = _struct(
    ("Id", L),
    ("SenderId", L),
    ("Partner", S),
    ("SenderName", S),
    ("SenderPrimaryPhone", S),
    ("DataStatus", I),
    ("CreatedTime", TS),
)

SHIPMENT_REQUESTS = _struct(
    ("Id", L),
    ("GroupShipmentId", L),
    ("PartnerId", L),
    ("StoreId", L),
    ("PickupStoreId", L),
    ("DeliveryStoreId", L),
    ("DataStatus", I),
    ("NoDeliveryAttempt", I),
    ("NoPickupAttempt", I),
    ("NoReturnAttempt", I),
    ("PackageQuantity", I),
    ("IsReturnable", I),
    ("IsShipped", I),
    ("PickupShipmentCreated", I),
    ("NeedToReDelivery", I),
    ("CreatedTime", TS),
    ("ModifiedTime", TS),
    ("ShippedTime", TS),
    ("LastPickupAttemptDateTime", TS),
    ("COD", MONEY),
    ("CostDiscount", MONEY),
    ("ValueManifest", MONEY),
    ("ValueGoods", MONEY),
    ("Weight", MONEY),
    ("OrderCode", S),
    ("CustomerOrderCode", S),
    ("Status", S),
    ("State", S),
    ("ServiceType", S),
    ("PickupCity", S),
    ("PickupDistrict", S),
    ("PickupWard", S),
    ("PickupRawAddress", S),
    ("ReceiverCity", S),
    ("ReceiverDistrict", S),
    ("ReceiverWard", S),
    ("ReceiverRawAddress", S),
    ("ReceiverName", S),
    ("ReceiverPrimaryPhone", S),
    ("PackageDescription", S),
    ("DeliveryNote", S),
    ("CouponCode", S),
    ("MasterCode", S),
)

SHIPMENT_LEGS = _struct(
    ("Id", L),
    ("ShipmentRequestId", L),
    ("GroupShipmentId", L),
    ("DataStatus", I),
    ("CreatedTime", TS),
    ("ModifiedTime", TS),
    ("OrderCode", S),
    ("CustomerOrderCode", S),
    ("ShipmentType", S),
    ("Status", S),
    ("State", S),
    ("TrackingNumberId", S),
    ("ReasonSendUnsuccess", S),
    ("ReasonPickupUnsuccessful", S),
)

TRIP_RIDERS = _struct(
    ("GroupShipmentId", L),
    ("UserId", L),
    ("IsSelected", I),
    ("CreatedTime", TS),
)

TRACKING_EVENTS = _struct(
    ("Id", L),
    ("ShipmentId", L),
    ("ShipmentRequestId", L),
    ("GroupShipmentId", L),
    ("ShipperId", L),
    ("DataStatus", I),
    ("Is3Pls", I),
    ("CreatedTime", TS),
    ("ModifiedTime", TS),
    ("Status", S),
    ("State", S),
    ("Note", S),
    ("ReasonSendUnsuccess", S),
    ("ReasonPickUpUnsuccessful", S),
)

APP_USERS = _struct(
    ("Id", L),
    ("OwnerId", L),
    ("Name", S),
    ("Role", S),
    ("PrimaryPhone", S),
    ("CreatedTime", TS),
)

PARTNER_STORES = _struct(
    ("Id", L),
    ("Name", S),
    ("City", S),
    ("District", S),
    ("RawAddress", S),
    ("PartnerId", L),
    ("CreatedTime", TS),
)

CARRIER_STATUS_MAP = _struct(("ts_status", S), ("status_3pl", S))

SCHEMAS = {
    "web_sessions": WEB_SESSIONS,
    "request_groups": REQUEST_GROUPS,
    "shipment_requests": SHIPMENT_REQUESTS,
    "shipment_legs": SHIPMENT_LEGS,
    "trip_riders": TRIP_RIDERS,
    "tracking_events": TRACKING_EVENTS,
    "app_users": APP_USERS,
    "partner_stores": PARTNER_STORES,
    "carrier_status_map": CARRIER_STATUS_MAP,
}


def _sessions_with_hits(session_fields, hit_fields, product_fields=None):
    """A session schema keeping only the named fields, down to hits and products."""
    top = {f.name: f.dataType for f in WEB_SESSIONS.fields}
    hit = {f.name: f.dataType for f in HIT.fields}
    prod = {f.name: f.dataType for f in PRODUCT.fields}
    hit_struct = [(n, hit[n]) for n in hit_fields]
    if product_fields is not None:
        hit_struct.append(("product", T.ArrayType(_struct(*[(n, prod[n]) for n in product_fields]),
                                                  True)))
    fields = [(n, top[n]) for n in session_fields]
    fields.append(("hits", T.ArrayType(_struct(*hit_struct), True)))
    return _struct(*fields)


# Narrow read schemas: the Parquet reader skips every nested column a report
# does not name, which matters most for the wide, repeated hit and product
# structs.
SESSIONS_FOR_FUNNEL = _sessions_with_hits(
    ["date", "trafficSource"], ["eCommerceAction"], ["productSKU"])
SESSIONS_FOR_ACTIONS = _sessions_with_hits(["date"], ["eCommerceAction"])
SESSIONS_FOR_STEPS = _sessions_with_hits(["date", "fullVisitorId"], ["hitNumber", "eCommerceAction"])
SESSIONS_FOR_PURCHASES = _sessions_with_hits(
    ["date", "fullVisitorId"], [], ["v2ProductName", "productQuantity", "productRevenue"])
SESSIONS_FOR_PRODUCT_LINES = _sessions_with_hits(
    ["date", "fullVisitorId", "visitId", "trafficSource"], ["hitNumber", "eCommerceAction"],
    ["productSKU", "v2ProductName", "productQuantity", "productRevenue"])
SESSIONS_FOR_INGEST = _sessions_with_hits(
    ["date", "fullVisitorId", "visitId", "visitStartTime", "totals", "trafficSource"],
    ["hitNumber"], ["productSKU"])
SESSIONS_FOR_FEATURES = _sessions_with_hits(
    ["date", "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "channelGrouping",
     "totals", "trafficSource"], ["eCommerceAction"], ["productSKU"])
