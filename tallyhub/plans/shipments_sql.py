"""Reference SQL (DuckDB dialect) for the parcel-logistics queries.

Each constant states, over tables registered as views under their own names,
what the query of the same name returns. Status-like codes compare on
``lower(rtrim(x))``. The test suite runs them on the sample data and compares
with the Spark results.
"""

# Distinct events with normalised keys, order code, leg type, ranks and
# per-request windows: the ranked event view written out in plain SQL.
_RANKED = """
ev AS (
    SELECT DISTINCT ON (Id) * FROM tracking_events ORDER BY Id
), coded AS (
    SELECT e.*, lower(rtrim(e.Status)) AS status_key, lower(rtrim(e.State)) AS state_key,
           COALESCE(r.OrderCode, l.OrderCode) AS order_code, lower(l.ShipmentType) AS leg_type
    FROM ev e
    LEFT JOIN shipment_requests r ON r.Id = e.ShipmentRequestId
    LEFT JOIN shipment_legs l ON l.Id = e.ShipmentId
), ranked AS (
    SELECT *,
        CASE WHEN order_code IS NOT NULL THEN ROW_NUMBER() OVER (
            PARTITION BY order_code, status_key ORDER BY ModifiedTime ASC NULLS FIRST, Id ASC) END
            AS rn_modified,
        CASE WHEN order_code IS NOT NULL THEN ROW_NUMBER() OVER (
            PARTITION BY order_code, status_key ORDER BY ModifiedTime DESC NULLS LAST, Id DESC) END
            AS rn_modified_desc,
        CASE WHEN order_code IS NOT NULL THEN ROW_NUMBER() OVER (
            PARTITION BY order_code, status_key, state_key
            ORDER BY CreatedTime ASC NULLS FIRST, Id ASC) END AS rn_completed,
        CASE WHEN order_code IS NOT NULL THEN ROW_NUMBER() OVER (
            PARTITION BY order_code ORDER BY CreatedTime DESC NULLS LAST, Id DESC) END AS rn_status,
        CASE WHEN ShipmentRequestId IS NOT NULL THEN LEAD(CreatedTime) OVER (
            PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id) END AS lead_created_time,
        CASE WHEN ShipmentRequestId IS NOT NULL THEN MIN(
            CASE WHEN state_key IN ('toreturn', 'confirmreturned') THEN CreatedTime END) OVER (
            PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS confirmed_return_time
    FROM coded
)"""

# Handover events labelled by hub kind and segment.
_HUB = """
hev AS (
    SELECT DISTINCT ON (Id) *, lower(rtrim(Status)) AS status_key
    FROM tracking_events WHERE ShipmentRequestId IS NOT NULL ORDER BY Id
), hw AS (
    SELECT *,
        LEAD(CreatedTime) OVER (PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id)
            AS lead_created_time,
        MIN(CASE WHEN status_key IN ('returned', 'returning') THEN CreatedTime END) OVER (
            PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_created_time_by_sm,
        MAX(CASE WHEN status_key IN ('sendunsuccessful', 'returned') THEN 1 ELSE 0 END) OVER (
            PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failed_so_far
    FROM hev
), hl AS (
    SELECT Id AS event_id, ShipmentRequestId AS request_id, status_key,
           CreatedTime AS created_time,
           CASE WHEN status_key = 'handed_over' AND Note IS NOT NULL THEN
               CASE WHEN lower(Note) LIKE '%sc%' THEN 'Kho SC' ELSE 'Kho hiện tại' END END
               AS is_sc_hub,
           CASE WHEN failed_so_far = 1 THEN 'Fail Delivery/Return' ELSE 'Handing over' END
               AS segment,
           lead_created_time, min_created_time_by_sm
    FROM hw WHERE status_key IN ('handing_over', 'handed_over')
), hub AS (
    SELECT event_id, request_id, status_key, created_time, is_sc_hub, segment,
           CAST(ROW_NUMBER() OVER (PARTITION BY request_id, segment
                                   ORDER BY created_time, event_id) AS INTEGER) AS rn_handing_over,
           lead_created_time, min_created_time_by_sm
    FROM hl
)"""

_TIER = """CASE WHEN {c} LIKE '%6%' THEN 'Sameday' WHEN {c} LIKE '%24%' THEN 'Nextday'
     WHEN {c} IS NULL THEN 'Sameday' WHEN {c} LIKE '%2%' THEN 'Express' ELSE {c} END"""


def _tier(col: str) -> str:
    return _TIER.format(c=col)


def _pickup_deadline(t: str, tier: str) -> str:
    d = f"date_trunc('day', {t})"
    return f"""CASE
    WHEN {tier} = 'Sameday' AND {t} < {d} + INTERVAL 630 MINUTE THEN {d} + INTERVAL 660 MINUTE
    WHEN {tier} = 'Sameday' AND {t} BETWEEN {d} + INTERVAL 630 MINUTE AND {d} + INTERVAL 959 MINUTE
        THEN {d} + INTERVAL 1020 MINUTE
    WHEN {tier} = 'Sameday' AND {t} > {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1440 MINUTE
    WHEN {tier} = 'Nextday' AND {t} < {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1020 MINUTE
    WHEN {tier} = 'Nextday' AND {t} > {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1440 MINUTE
END"""


def _rod_deadline(t: str, tier: str) -> str:
    d = f"date_trunc('day', {t})"
    return f"""CASE
    WHEN {tier} = 'Sameday' AND {t} < {d} + INTERVAL 630 MINUTE THEN {d} + INTERVAL 1440 MINUTE
    WHEN {tier} = 'Sameday' AND {t} > {d} + INTERVAL 660 MINUTE THEN {d} + INTERVAL 2160 MINUTE
    WHEN {tier} = 'Nextday' AND {t} < {d} + INTERVAL 1440 MINUTE THEN {d} + INTERVAL 2880 MINUTE
END"""


def _transfer_deadline(t: str, tier: str) -> str:
    d = f"date_trunc('day', {t})"
    return f"""CASE
    WHEN {tier} = 'Sameday' AND {t} < {d} + INTERVAL 630 MINUTE THEN {d} + INTERVAL 660 MINUTE
    WHEN {tier} = 'Sameday' AND {t} BETWEEN {d} + INTERVAL 630 MINUTE AND {d} + INTERVAL 959 MINUTE
        THEN {d} + INTERVAL 1080 MINUTE
    WHEN {tier} = 'Sameday' AND {t} > {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1920 MINUTE
    WHEN {tier} = 'Nextday' AND {t} < {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1080 MINUTE
    WHEN {tier} = 'Nextday' AND {t} > {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1920 MINUTE
END"""


def _hub_deadline(t: str) -> str:
    d = f"date_trunc('day', {t})"
    return f"""CASE
    WHEN {t} < {d} + INTERVAL 540 MINUTE THEN {d} + INTERVAL 720 MINUTE
    WHEN {t} BETWEEN {d} + INTERVAL 540 MINUTE AND {d} + INTERVAL 959 MINUTE
        THEN {d} + INTERVAL 1440 MINUTE
    WHEN {t} > {d} + INTERVAL 960 MINUTE THEN {d} + INTERVAL 1920 MINUTE
END"""


_SELECTED_RIDER = """
rider AS (
    SELECT GroupShipmentId AS trip,
           COUNT(*) FILTER (WHERE IsSelected = 1) AS selected_count,
           MIN(UserId) FILTER (WHERE IsSelected = 1) AS rider_id
    FROM trip_riders GROUP BY 1
)"""

_FACT_SPINE = """
spine AS (
    SELECT r.Id AS request_id, l.Id AS leg_id, COALESCE(r.OrderCode, l.OrderCode) AS ma_package_,
           r.PartnerId AS partner_id, r.CreatedTime AS request_time, r.GroupShipmentId,
           l.CreatedTime AS leg_created, l.CustomerOrderCode AS leg_customer_code
    FROM shipment_requests r
    LEFT JOIN shipment_legs l ON l.ShipmentRequestId = r.Id
    WHERE r.CreatedTime >= TIMESTAMP '2022-01-01 00:00:00'
      AND r.PartnerId NOT IN (1037, 1067, 1066, 1053)
      AND (r.DataStatus IS NULL OR r.DataStatus <> 2)
      AND lower(rtrim(r.Status)) <> 'wrongrequest'
      AND (l.DataStatus IS NULL OR l.DataStatus <> 2)
)"""

_RESOLVED_SENDER = """
sender AS (
    SELECT g.Id AS group_id, COALESCE(u.OwnerId, g.SenderId) AS sender_id,
           COALESCE(o.Name, g.SenderName) AS sender_name
    FROM request_groups g
    LEFT JOIN app_users u ON u.Id = g.SenderId
    LEFT JOIN app_users o ON o.Id = u.OwnerId
)"""

_DELIVERED = """
delivered AS (
    SELECT order_code, Id AS delivered_event_id, CreatedTime AS delivered_time,
           ShipperId AS delivered_shipper_id
    FROM ranked
    WHERE status_key = 'completed' AND State IS NULL AND rn_completed = 1
), delivered_requests AS (
    SELECT r.*, d.delivered_time
    FROM shipment_requests r JOIN delivered d ON d.order_code = r.OrderCode
)"""

_PICKED_UP = """
picked AS (
    SELECT ShipmentRequestId AS rid, CreatedTime AS picked_up_time FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY ShipmentRequestId
                                     ORDER BY ModifiedTime DESC NULLS LAST, Id DESC) AS rn
        FROM tracking_events
        WHERE lower(rtrim(Status)) = 'pickuped' AND ShipmentRequestId IS NOT NULL)
    WHERE rn = 1
)"""


def _carrier_events(since: str) -> str:
    return f"""
c_ev AS (
    SELECT l.OrderCode AS order_code, t.Id, t.Status, t.ShipperId, t.CreatedTime,
           lower(rtrim(t.Status)) AS s
    FROM tracking_events t JOIN shipment_legs l ON l.Id = t.ShipmentId
    WHERE t.Is3Pls = 1 AND l.OrderCode IS NOT NULL AND t.CreatedTime >= {since}
)"""


TRACKING_LOG_INGEST_SQL = """
SELECT DISTINCT ON (Id) *, lower(rtrim(Status)) AS status_key, lower(rtrim(State)) AS state_key
FROM tracking_events ORDER BY Id
"""

SERVICE_TIER_SQL = f"""
SELECT Id AS request_id, ServiceType AS service_type, {_tier('ServiceType')} AS service_express
FROM shipment_requests
"""

CARRIER_ATTRIBUTION_SQL = f"""
WITH {_SELECTED_RIDER.strip()},
names AS (
    SELECT rider.trip, u.Name AS rider_name FROM rider LEFT JOIN app_users u ON u.Id = rider.rider_id
), codes AS (
    SELECT DISTINCT l.OrderCode AS code
    FROM tracking_events t JOIN shipment_legs l ON l.Id = t.ShipmentId
    WHERE t.Is3Pls = 1 AND lower(rtrim(t.Status)) IN ('active', '3pls_picking')
      AND l.OrderCode IS NOT NULL
)
SELECT l.Id AS leg_id, l.OrderCode AS order_code, names.rider_name,
       codes.code IS NOT NULL AS is_3pl,
       CASE WHEN codes.code IS NOT NULL THEN
           CASE WHEN lower(names.rider_name) LIKE '%ghn%' THEN 'GHN'
                WHEN lower(names.rider_name) LIKE '%ninjavan%' THEN 'NJV'
                ELSE names.rider_name END END AS carrier,
       CASE WHEN codes.code IS NOT NULL THEN ps.City END AS pickup_city,
       CASE WHEN codes.code IS NOT NULL THEN r.ReceiverCity END AS delivery_city
FROM shipment_legs l
LEFT JOIN names ON names.trip = l.GroupShipmentId
LEFT JOIN codes ON codes.code = l.OrderCode
LEFT JOIN shipment_requests r ON r.Id = l.ShipmentRequestId
LEFT JOIN partner_stores ps ON ps.Id = r.StoreId
WHERE l.DataStatus IS NULL OR l.DataStatus <> 2
"""

LATEST_LEG_PER_ORDER_SQL = """
WITH live AS (SELECT * FROM shipment_legs WHERE DataStatus IS NULL OR DataStatus <> 2)
SELECT Id AS leg_id, OrderCode AS order_code, ShipmentRequestId AS request_id, Status AS status,
       CAST(1 AS INTEGER) AS row_no
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderCode ORDER BY Id DESC) AS rn
      FROM live WHERE OrderCode IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT Id, OrderCode, ShipmentRequestId, Status, CAST(NULL AS INTEGER) FROM live
WHERE OrderCode IS NULL
"""

CLOSED_TIME_PER_LEG_SQL = """
SELECT ShipmentId AS leg_id, Id AS closed_event_id, ModifiedTime AS closed_time,
       ShipperId AS shipper_id
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ShipmentId ORDER BY ModifiedTime ASC NULLS FIRST, Id)
              AS rn
    FROM tracking_events
    WHERE lower(rtrim(Status)) = 'completed' AND DataStatus IS NOT NULL AND DataStatus <> 2
      AND ShipmentId IS NOT NULL)
WHERE rn = 1
"""

RANK_EVENTS_SQL = f"""
WITH {_RANKED.strip()}
SELECT Id AS event_id, order_code, status_key, state_key,
       CAST(rn_modified AS INTEGER) AS rn_modified,
       CAST(rn_modified_desc AS INTEGER) AS rn_modified_desc,
       CAST(rn_completed AS INTEGER) AS rn_completed, CAST(rn_status AS INTEGER) AS rn_status,
       lead_created_time, confirmed_return_time
FROM ranked
"""

DELIVERY_ATTEMPT_TIMES_SQL = f"""
WITH {_RANKED.strip()}
SELECT order_code, COUNT(*) AS fail_count,
       MAX(CreatedTime) FILTER (WHERE rn_modified_desc = 1) AS last_fail_time,
       MAX(ReasonSendUnsuccess) FILTER (WHERE rn_modified_desc = 1) AS last_fail_reason,
       MAX(ModifiedTime) FILTER (WHERE rn_modified = 2) AS second_fail_modified_time
FROM ranked
WHERE order_code IS NOT NULL AND status_key = 'sendunsuccessful'
GROUP BY 1
"""

PICKUP_MILESTONES_SQL = f"""
WITH {_RANKED.strip()}
SELECT order_code,
       MAX(CreatedTime) FILTER (WHERE status_key = 'pickuped' AND rn_modified_desc = 1)
           AS picked_up_time,
       MAX(ShipperId) FILTER (WHERE status_key = 'pickuped' AND rn_modified_desc = 1)
           AS picked_up_shipper_id,
       MAX(CreatedTime) FILTER (WHERE status_key = 'pickupunsuccessful' AND rn_modified_desc = 1)
           AS pickup_fail_time,
       MAX(ReasonPickUpUnsuccessful) FILTER (WHERE status_key = 'pickupunsuccessful'
                                             AND rn_modified_desc = 1) AS pickup_fail_reason,
       MAX(CreatedTime) FILTER (WHERE rn_modified_desc = 1 AND state_key = 'pickupfailed')
           AS pickup_failed_time
FROM ranked
WHERE order_code IS NOT NULL
GROUP BY 1
HAVING COUNT(*) FILTER (WHERE status_key IN ('pickuped', 'pickupunsuccessful')) > 0
"""

RETURN_MILESTONES_SQL = f"""
WITH {_RANKED.strip()}
SELECT order_code,
       MAX(ModifiedTime) FILTER (WHERE status_key = 'returning' AND rn_modified_desc = 1
                                 AND leg_type = 'return') AS start_returning_time,
       MAX(ModifiedTime) FILTER (WHERE status_key = 'returned' AND rn_modified = 1
                                 AND leg_type = 'return') AS completed_returned_time,
       MIN(CreatedTime) FILTER (WHERE status_key = 'returned'
                                AND Note = 'Đơn hàng chuyển hoàn thành công') AS returned_time
FROM ranked
WHERE order_code IS NOT NULL AND status_key IN ('returning', 'returned')
GROUP BY 1
"""

FIRST_COMPLETED_DELIVERY_SQL = f"""
WITH {_RANKED.strip()}, {_DELIVERED.strip()}
SELECT order_code, delivered_event_id, delivered_time, delivered_shipper_id FROM delivered
"""

HANDOVER_TIMES_SQL = f"""
WITH {_RANKED.strip()}
SELECT order_code,
       MAX(CreatedTime) FILTER (WHERE status_key = 'handing_over' AND rn_modified = 1)
           AS send_handing_over_time,
       MAX(CreatedTime) FILTER (WHERE status_key = 'handed_over' AND rn_modified = 1)
           AS send_handed_over_time,
       MAX(ModifiedTime) FILTER (WHERE status_key = 'handing_over' AND rn_modified_desc = 1)
           AS max_handing_over_time
FROM ranked
WHERE order_code IS NOT NULL AND status_key IN ('handing_over', 'handed_over')
GROUP BY 1
"""

DELIVERY_PROGRESS_SQL = f"""
WITH {_RANKED.strip()}
SELECT order_code,
       MAX(CreatedTime) FILTER (WHERE status_key = 'new' AND rn_modified_desc = 1
                                AND State IS NULL AND leg_type = 'delivery') AS createdtrip_datetime,
       MIN(ModifiedTime) FILTER (WHERE status_key IN ('onway', 'active') AND rn_modified = 1
                                 AND leg_type = 'delivery') AS start_delivery_time,
       MAX(Status) FILTER (WHERE rn_status = 1) AS updated_status
FROM ranked
WHERE order_code IS NOT NULL
GROUP BY 1
"""

RETURN_TRANSFER_TIMES_SQL = f"""
WITH {_RANKED.strip()},
owner AS (
    SELECT OrderCode, {_tier('ServiceType')} AS tier FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderCode ORDER BY Id DESC) AS rn
        FROM shipment_requests WHERE OrderCode IS NOT NULL)
    WHERE rn = 1
), top AS (
    SELECT order_code, ShipmentRequestId,
           CASE WHEN confirmed_return_time IS NOT NULL THEN CreatedTime END AS st,
           CASE WHEN confirmed_return_time IS NOT NULL THEN lead_created_time END AS en
    FROM ranked WHERE status_key = 'handing_over' AND rn_modified_desc = 1
), tiered AS (
    SELECT top.*, CASE WHEN owner.OrderCode IS NOT NULL THEN owner.tier
                       WHEN er.Id IS NOT NULL THEN {_tier('er.ServiceType')} END AS tier
    FROM top
    LEFT JOIN owner ON owner.OrderCode = top.order_code
    LEFT JOIN shipment_requests er ON er.Id = top.ShipmentRequestId
)
SELECT order_code, tier, st AS start_transfer_time_to_return,
       en AS end_transfer_time_to_return,
       {_transfer_deadline('st', 'tier')} AS expected_transfer_time_to_return
FROM tiered
"""

SC_HUB_INBOUND_OUTBOUND_SQL = f"""
WITH {_HUB.strip()}
SELECT ShipmentRequestId AS request_id, MIN(ModifiedTime) AS inbounded_sc_time,
       CASE WHEN bool_or(lead_created_time IS NULL) THEN NULL ELSE MIN(lead_created_time) END
           AS outbounded_sc_time
FROM hw
WHERE status_key = 'handed_over' AND lower(Note) LIKE '%sc%'
  AND CreatedTime >= TIMESTAMP '2022-01-01 00:00:00'
GROUP BY 1
"""

HUB_HANDOVERS_SQL = f"""
WITH {_HUB.strip()}
SELECT * FROM hub
"""

EXPECTED_DELIVERY_TIME_FROM_HUB_SQL = f"""
WITH {_HUB.strip()},
first_in AS (
    SELECT request_id, MIN(created_time) AS t FROM hub
    WHERE is_sc_hub = 'Kho hiện tại' AND segment = 'Fail Delivery/Return'
    GROUP BY 1
)
SELECT request_id, t AS inbounded_time_for_send, {_hub_deadline('t')} AS expected_delivery_time
FROM first_in
"""

REQUEST_HUB_TIMES_SQL = f"""
WITH {_HUB.strip()},
confirmed AS (
    SELECT Id, MIN(CASE WHEN lower(rtrim(State)) IN ('toreturn', 'confirmreturned') THEN CreatedTime END) OVER (
        PARTITION BY ShipmentRequestId ORDER BY CreatedTime, Id ROWS UNBOUNDED PRECEDING) AS confirmed_at FROM hev
), sc AS (
    SELECT *, row_number() OVER (PARTITION BY ShipmentRequestId ORDER BY ModifiedTime NULLS FIRST, Id) = 1 AS entry
    FROM hw WHERE status_key = 'handed_over' AND lower(Note) LIKE '%sc%' AND CreatedTime >= TIMESTAMP '2022-01-01'
), sent AS (
    SELECT ShipmentRequestId AS request_id, MAX(CreatedTime) FILTER (WHERE entry) AS sc_in,
           CASE WHEN bool_and(lead_created_time IS NOT NULL) THEN MIN(lead_created_time) END AS sc_out
    FROM sc GROUP BY 1
), hub_in AS (
    SELECT request_id, MIN(created_time) AS hub_in FROM hub
    WHERE is_sc_hub = 'Kho hiện tại' AND segment = 'Fail Delivery/Return' GROUP BY 1
), hub_return AS (
    SELECT DISTINCT ON (request_id) request_id, created_time AS hub_back, lead_created_time AS hub_left
    FROM hub JOIN confirmed ON Id = event_id JOIN shipment_requests r ON r.Id = request_id
    WHERE is_sc_hub = 'Kho hiện tại' AND confirmed_at IS NOT NULL AND r.OrderCode IS NOT NULL
    ORDER BY request_id, created_time DESC, event_id DESC
), sc_return AS (
    SELECT DISTINCT ON (request_id) request_id, created_time AS sc_back, lead_created_time AS sc_left FROM hub
    WHERE is_sc_hub = 'Kho SC' AND segment = 'Fail Delivery/Return' AND min_created_time_by_sm IS NOT NULL
    ORDER BY request_id, created_time DESC, event_id DESC
)
SELECT request_id, sc_in AS inbounded_sc_time_for_send, sc_out AS outbounded_time_sc_for_send,
       hub_in AS inbounded_time_for_send, hub_back AS inbounded_time_for_return,
       hub_left AS outbounded_time_for_return, sc_back AS inbounded_time_sc_for_return,
       sc_left AS outbound_time_sc_for_return
FROM sent FULL JOIN hub_in USING (request_id) FULL JOIN hub_return USING (request_id)
FULL JOIN sc_return USING (request_id)
"""

HUB_DWELL_TIME_SQL = f"""
WITH {_HUB.strip()},
d AS (
    SELECT CAST(created_time AS DATE) AS day, is_sc_hub AS hub,
           (epoch_us(lead_created_time) - epoch_us(created_time)) / 3600000000.0 AS dwell
    FROM hub
    WHERE status_key = 'handed_over' AND is_sc_hub IS NOT NULL AND lead_created_time IS NOT NULL
)
SELECT day, hub, COUNT(*) AS entries, AVG(dwell) AS avg_dwell_hours, MAX(dwell) AS max_dwell_hours
FROM d GROUP BY 1, 2
"""

SELECTED_RIDER_PER_TRIP_SQL = f"""
WITH {_SELECTED_RIDER.strip()}
SELECT trip AS trip_id, selected_count, rider_id, u.Name AS rider_name
FROM rider LEFT JOIN app_users u ON u.Id = rider.rider_id
"""

FACT_SPINE_SQL = f"""
WITH {_FACT_SPINE.strip()}
SELECT request_id, leg_id, ma_package_, partner_id, request_time FROM spine
"""

FACT_SPINE_DEDUP_SQL = f"""
WITH {_FACT_SPINE.strip()},
u AS (
    SELECT *, CASE WHEN leg_created IS NULL OR leg_created <= request_time THEN request_time
                   ELSE leg_created END AS last_updated
    FROM spine
), step1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY leg_customer_code
            ORDER BY leg_created DESC NULLS LAST, leg_id DESC NULLS LAST, request_id DESC) AS rn
        FROM u WHERE leg_customer_code IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT * FROM u WHERE leg_customer_code IS NULL
)
SELECT ma_package_, request_id, leg_id, last_updated AS last_updated_datetime FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ma_package_
        ORDER BY last_updated DESC NULLS LAST, leg_id DESC NULLS LAST, request_id DESC) AS rn
    FROM step1)
WHERE rn = 1
"""

SHIPMENT_FACT_COVERAGE_SQL = """
WITH judged AS (
    SELECT r.*, CASE
        WHEN r.GroupShipmentId NOT IN (SELECT Id FROM request_groups) THEN 'no_group'
        WHEN r.PartnerId IN (1037, 1067, 1066, 1053) THEN 'excluded_partner'
        WHEN r.DataStatus = 2 THEN 'deleted'
        WHEN r.Status IS NULL OR lower(rtrim(r.Status)) = 'wrongrequest' THEN 'wrong_request'
        WHEN r.CreatedTime < TIMESTAMP '2022-01-01 00:00:00' THEN 'before_start' END AS early
    FROM shipment_requests r
), spine AS (
    SELECT j.Id AS rid, l.Id AS leg, COALESCE(j.OrderCode, l.OrderCode) AS code, l.CustomerOrderCode AS customer_code,
           l.CreatedTime AS leg_time, GREATEST(j.CreatedTime, l.CreatedTime) AS updated
    FROM judged j LEFT JOIN shipment_legs l ON l.ShipmentRequestId = j.Id
    WHERE j.early IS NULL AND l.DataStatus IS DISTINCT FROM 2
), first_step AS (
    SELECT * FROM spine QUALIFY customer_code IS NULL OR ROW_NUMBER() OVER (
        PARTITION BY customer_code ORDER BY leg_time DESC NULLS LAST, leg DESC NULLS LAST, rid DESC) = 1
), second_step AS (
    SELECT * FROM first_step QUALIFY ROW_NUMBER() OVER (
        PARTITION BY code ORDER BY updated DESC NULLS LAST, leg DESC NULLS LAST, rid DESC) = 1
)
SELECT Id AS request_id, OrderCode AS order_code, CASE
    WHEN early IS NOT NULL THEN early
    WHEN Id NOT IN (SELECT rid FROM spine) THEN 'legs_deleted'
    WHEN Id NOT IN (SELECT rid FROM first_step) THEN 'shared_customer_code'
    WHEN Id NOT IN (SELECT rid FROM second_step) THEN 'shared_order_code'
    ELSE 'in_fact' END AS outcome
FROM judged
"""

LAST_STATUS_SPINE_SQL = """
WITH j AS (
    SELECT g.Id AS group_id, r.Id AS request_id, l.Id AS leg_id, r.OrderCode AS order_code,
           l.OrderCode AS leg_code
    FROM request_groups g
    JOIN shipment_requests r ON r.GroupShipmentId = g.Id
    LEFT JOIN shipment_legs l ON l.ShipmentRequestId = r.Id AND l.DataStatus <> 2
    WHERE (g.DataStatus IS NULL OR g.DataStatus <> 2)
      AND (r.DataStatus IS NULL OR r.DataStatus <> 2)
      AND r.CreatedTime >= TIMESTAMP '2023-07-01 00:00:00' - INTERVAL 60 DAY
)
SELECT group_id, request_id, leg_id, order_code, CAST(1 AS INTEGER) AS row_no FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY leg_code ORDER BY leg_id DESC) AS rn
    FROM j WHERE leg_code IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT group_id, request_id, leg_id, order_code, CAST(NULL AS INTEGER) FROM j WHERE leg_code IS NULL
"""

LAST_STATUS_MILESTONES_SQL = f"""
WITH {_SELECTED_RIDER.strip()},
live AS (SELECT * FROM shipment_legs WHERE DataStatus <> 2),
pickup_leg AS (
    SELECT ShipmentRequestId AS rid, MAX(Id) AS pleg FROM live
    WHERE lower(rtrim(ShipmentType)) = 'pickup' AND lower(rtrim(Status)) = 'pickuped'
    GROUP BY 1
), e AS (SELECT *, lower(rtrim(Status)) AS s FROM tracking_events)
SELECT l.Id AS leg_id, rider.rider_id,
       (SELECT CreatedTime FROM e WHERE e.ShipmentId = l.Id AND e.ShipperId = rider.rider_id
          AND e.s = 'completed' AND e.State IS NULL ORDER BY e.Id LIMIT 1) AS complete_datetime,
       (SELECT CreatedTime FROM e WHERE e.ShipmentId = l.Id AND e.ShipperId = rider.rider_id
          AND e.s = 'returned' AND e.State IS NULL ORDER BY e.Id LIMIT 1) AS return_datetime,
       (SELECT CreatedTime FROM e WHERE e.ShipmentId = pickup_leg.pleg AND e.s = 'pickuped'
          ORDER BY e.Id LIMIT 1) AS picked_up_datetime
FROM live l
LEFT JOIN rider ON rider.trip = l.GroupShipmentId
LEFT JOIN pickup_leg ON pickup_leg.rid = l.ShipmentRequestId
"""

CARRIER_MILESTONES_RECENT_SQL = f"""
WITH {_carrier_events("TIMESTAMP '2023-07-01 00:00:00' - INTERVAL 60 DAY").strip()}
SELECT order_code,
       MIN(CreatedTime) FILTER (WHERE s IN ('active', '3pls_picking')) AS assign_time,
       MIN(CreatedTime) FILTER (WHERE s = 'pickuped') AS pickup_time
FROM c_ev WHERE s IN ('active', '3pls_picking', 'pickuped')
GROUP BY 1
"""

CARRIER_MILESTONES_SINCE_START_SQL = f"""
WITH {_carrier_events("TIMESTAMP '2022-01-01 00:00:00'").strip()}
SELECT order_code,
       MIN(CreatedTime) FILTER (WHERE s IN ('active', '3pls_picking')) AS assign_time,
       MIN(CreatedTime) FILTER (WHERE s = 'pickuped') AS pickup_time,
       MIN(CreatedTime) FILTER (WHERE s = 'returned') AS return_time
FROM c_ev WHERE s IN ('active', '3pls_picking', 'pickuped', 'returned')
GROUP BY 1
"""

LATEST_CARRIER_STATUS_SQL = f"""
WITH {_carrier_events("TIMESTAMP '2022-01-01 00:00:00'").strip()},
last AS (
    SELECT DISTINCT order_code, Id, Status FROM (
        SELECT *, MAX(Id) OVER (PARTITION BY order_code) AS top FROM c_ev)
    WHERE Id = top
), labels AS (
    SELECT lower(rtrim(ts_status)) AS k, MIN(status_3pl) AS label
    FROM carrier_status_map GROUP BY 1
)
SELECT order_code, Id AS last_event_id, Status AS status_raw, labels.label AS status_3pl
FROM last LEFT JOIN labels ON labels.k = lower(rtrim(last.Status))
"""

EXPECTED_PICKUP_TIME_SQL = f"""
WITH r AS (SELECT Id, CreatedTime, {_tier('ServiceType')} AS tier FROM shipment_requests)
SELECT Id AS request_id, tier, CreatedTime AS request_time,
       {_pickup_deadline('CreatedTime', 'tier')} AS expected_pickup_time
FROM r
"""

PICKUP_BASED_DEADLINES_SQL = f"""
WITH {_PICKED_UP.strip()},
r AS (
    SELECT Id, OrderCode, {_tier('ServiceType')} AS tier
    FROM shipment_requests WHERE OrderCode IS NOT NULL
)
SELECT r.Id AS request_id, r.OrderCode AS order_code, r.tier, picked.picked_up_time,
       {_rod_deadline('picked.picked_up_time', 'r.tier')} AS expected_delivery_rod_time,
       {_transfer_deadline('picked.picked_up_time', 'r.tier')} AS expected_transfer_time_for_send
FROM r LEFT JOIN picked ON picked.rid = r.Id
"""

SLA_DEADLINE_BANDS_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (Id) * FROM tracking_events ORDER BY Id),
x AS (
    SELECT ev.Id, ev.CreatedTime AS t, {_tier('r.ServiceType')} AS tier
    FROM ev JOIN shipment_requests r ON r.Id = ev.ShipmentRequestId
)
SELECT Id AS event_id, tier, t,
       {_pickup_deadline('t', 'tier')} AS pickup_deadline,
       {_rod_deadline('t', 'tier')} AS rod_deadline,
       {_transfer_deadline('t', 'tier')} AS transfer_deadline,
       {_hub_deadline('t')} AS delivery_deadline
FROM x
"""

RESOLVE_SENDER_SQL = f"""
WITH {_RESOLVED_SENDER.strip()}
SELECT * FROM sender
"""

SENDER_ROOT_OWNER_SQL = """
WITH RECURSIVE walk(user_id, node, depth, path, stop) AS (
    SELECT Id, Id, 0, [Id], false FROM app_users
    UNION ALL
    SELECT w.user_id, o.Id, w.depth + 1, list_append(w.path, o.Id), list_contains(w.path, o.Id)
    FROM walk w
    JOIN app_users cur ON cur.Id = w.node
    JOIN app_users o ON o.Id = cur.OwnerId
    WHERE NOT w.stop
), ends AS (
    SELECT w.user_id, w.node, w.depth, w.stop,
           ROW_NUMBER() OVER (PARTITION BY w.user_id ORDER BY w.depth DESC) AS rn
    FROM walk w
)
SELECT user_id,
       CASE WHEN bool_or(stop) THEN NULL ELSE MAX(node) FILTER (WHERE rn = 1) END AS root_id,
       CAST(CASE WHEN bool_or(stop) THEN NULL ELSE MAX(depth) END AS INTEGER) AS depth
FROM ends GROUP BY 1
"""

IN_TRANSIT_FLAG_SQL = """
WITH last AS (
    SELECT ShipmentRequestId AS rid, MAX(Id) AS last_id FROM tracking_events
    WHERE ShipmentRequestId IS NOT NULL GROUP BY 1
), last_status AS (
    SELECT DISTINCT last.rid, last.last_id, lower(rtrim(t.Status)) AS s
    FROM last JOIN tracking_events t ON t.Id = last.last_id
)
SELECT r.Id AS request_id, ls.last_id AS last_event_id,
       CAST(CASE WHEN ls.s = 'handing_over' THEN 1 ELSE 0 END AS INTEGER) AS is_on_transit
FROM shipment_requests r LEFT JOIN last_status ls ON ls.rid = r.Id
"""

ORDER_CODE_MISMATCHES_SQL = """
SELECT l.Id AS leg_id, l.ShipmentRequestId AS request_id, l.OrderCode AS leg_code,
       r.OrderCode AS request_code,
       CASE WHEN r.OrderCode IS NULL THEN 'leg_only'
            WHEN l.OrderCode IS NULL THEN 'request_only' ELSE 'different' END AS kind
FROM shipment_legs l JOIN shipment_requests r ON r.Id = l.ShipmentRequestId
WHERE l.OrderCode IS DISTINCT FROM r.OrderCode
"""

DUPLICATE_CUSTOMER_ORDER_CODES_SQL = """
SELECT CustomerOrderCode AS customer_order_code, COUNT(*) AS request_count,
       COALESCE(list_sort(list(OrderCode) FILTER (WHERE OrderCode IS NOT NULL)), []) AS order_codes,
       list_sort(list(Id)) AS request_ids
FROM shipment_requests WHERE CustomerOrderCode IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""

REPORT_SQL = {
    "tracking_log_ingest": TRACKING_LOG_INGEST_SQL,
    "service_tier": SERVICE_TIER_SQL,
    "carrier_attribution": CARRIER_ATTRIBUTION_SQL,
    "latest_leg_per_order": LATEST_LEG_PER_ORDER_SQL,
    "closed_time_per_leg": CLOSED_TIME_PER_LEG_SQL,
    "rank_events": RANK_EVENTS_SQL,
    "delivery_attempt_times": DELIVERY_ATTEMPT_TIMES_SQL,
    "pickup_milestones": PICKUP_MILESTONES_SQL,
    "return_milestones": RETURN_MILESTONES_SQL,
    "first_completed_delivery": FIRST_COMPLETED_DELIVERY_SQL,
    "handover_times": HANDOVER_TIMES_SQL,
    "delivery_progress": DELIVERY_PROGRESS_SQL,
    "return_transfer_times": RETURN_TRANSFER_TIMES_SQL,
    "sc_hub_inbound_outbound": SC_HUB_INBOUND_OUTBOUND_SQL,
    "request_hub_times": REQUEST_HUB_TIMES_SQL,
    "hub_handovers": HUB_HANDOVERS_SQL,
    "expected_delivery_time_from_hub": EXPECTED_DELIVERY_TIME_FROM_HUB_SQL,
    "hub_dwell_time": HUB_DWELL_TIME_SQL,
    "selected_rider_per_trip": SELECTED_RIDER_PER_TRIP_SQL,
    "fact_spine": FACT_SPINE_SQL,
    "fact_spine_dedup": FACT_SPINE_DEDUP_SQL,
    "shipment_fact_coverage": SHIPMENT_FACT_COVERAGE_SQL,
    "last_status_spine": LAST_STATUS_SPINE_SQL,
    "last_status_milestones": LAST_STATUS_MILESTONES_SQL,
    "carrier_milestones_recent": CARRIER_MILESTONES_RECENT_SQL,
    "carrier_milestones_since_start": CARRIER_MILESTONES_SINCE_START_SQL,
    "streaming_carrier_milestones": CARRIER_MILESTONES_SINCE_START_SQL,
    "latest_carrier_status": LATEST_CARRIER_STATUS_SQL,
    "expected_pickup_time": EXPECTED_PICKUP_TIME_SQL,
    "pickup_based_deadlines": PICKUP_BASED_DEADLINES_SQL,
    "sla_deadline_bands": SLA_DEADLINE_BANDS_SQL,
    "resolve_sender": RESOLVE_SENDER_SQL,
    "sender_root_owner": SENDER_ROOT_OWNER_SQL,
    "in_transit_flag": IN_TRANSIT_FLAG_SQL,
    "order_code_mismatches": ORDER_CODE_MISMATCHES_SQL,
    "duplicate_customer_order_codes": DUPLICATE_CUSTOMER_ORDER_CODES_SQL,
}
