"""Reference SQL (DuckDB dialect) for the operational reports.

Each constant states, over tables registered as views under their own names,
what the report of the same name returns; the daily status snapshot is
written as the plain day-by-request brute force. The test suite runs them on
the sample data and compares with the Spark results.
"""

from tallyhub.plans.shipments_sql import _DELIVERED, _FACT_SPINE, _PICKED_UP, _RANKED, _RESOLVED_SENDER
from tallyhub.plans.shipments_sql import _carrier_events, _pickup_deadline, _tier

_EVENTS = """
ev AS (
    SELECT DISTINCT ON (Id) *, lower(rtrim(Status)) AS status_key, lower(rtrim(State)) AS state_key
    FROM tracking_events ORDER BY Id
)"""

_SPINE_REQUESTS = f"""
{_FACT_SPINE.strip()},
spine_requests AS (
    SELECT DISTINCT request_id, partner_id, request_time, GroupShipmentId FROM spine
)"""

DAILY_STATUS_SNAPSHOT_SQL = f"""
WITH {_EVENTS.strip()},
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2023-06-30', INTERVAL 1 DAY) AS g(d)
), state AS (
    SELECT days.day, ev.ShipmentRequestId, ev.status_key,
           ROW_NUMBER() OVER (PARTITION BY days.day, ev.ShipmentRequestId
                              ORDER BY ev.CreatedTime DESC, ev.Id DESC) AS rn
    FROM days JOIN ev ON ev.CreatedTime < days.day + INTERVAL 1 DAY
    WHERE ev.ShipmentRequestId IS NOT NULL
)
SELECT day, status_key, COUNT(*) AS requests FROM state WHERE rn = 1 GROUP BY 1, 2
"""

AGING_OPEN_ORDERS_SQL = """
WITH last AS (
    SELECT t.ShipmentRequestId AS request_id, r.OrderCode AS order_code,
           lower(rtrim(t.Status)) AS status_key, t.CreatedTime AS last_time,
           ROW_NUMBER() OVER (PARTITION BY t.ShipmentRequestId
                              ORDER BY t.CreatedTime DESC, t.Id DESC) AS rn
    FROM tracking_events t JOIN shipment_requests r ON r.Id = t.ShipmentRequestId
    WHERE t.CreatedTime <= TIMESTAMP '2023-07-01 00:00:00'
)
SELECT request_id, order_code, status_key, last_time,
       CAST(floor((epoch_us(TIMESTAMP '2023-07-01 00:00:00') - epoch_us(last_time))
                  / 86400000000.0) AS INTEGER) AS age_days
FROM last
WHERE rn = 1 AND status_key NOT IN ('completed', 'returned', 'canceled')
  AND (epoch_us(TIMESTAMP '2023-07-01 00:00:00') - epoch_us(last_time)) >= 3 * 86400000000
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {_EVENTS.strip()},
pairs AS (
    SELECT ShipmentId, status_key AS from_status,
           LEAD(status_key) OVER (PARTITION BY ShipmentId ORDER BY CreatedTime, Id) AS to_status
    FROM ev WHERE ShipmentId IS NOT NULL
)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT ShipmentId) AS legs
FROM pairs WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

RIDER_DAILY_WORKLOAD_SQL = f"""
WITH {_EVENTS.strip()}
SELECT ShipperId AS rider_id, CAST(CreatedTime AS DATE) AS day, COUNT(*) AS events,
       COUNT(DISTINCT ShipmentId) AS legs, COUNT(DISTINCT ShipmentRequestId) AS requests
FROM ev WHERE ShipperId IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_SUCCESS_BY_RIDER_MONTH_SQL = f"""
WITH {_EVENTS.strip()},
m AS (
    SELECT ShipperId AS rider_id, strftime(CreatedTime, '%Y-%m') AS month,
           COUNT(DISTINCT ShipmentId) FILTER (WHERE status_key = 'completed' AND State IS NULL)
               AS delivered,
           COUNT(*) FILTER (WHERE status_key = 'sendunsuccessful') AS failed
    FROM ev WHERE ShipperId IS NOT NULL GROUP BY 1, 2
)
SELECT rider_id, month, delivered, failed,
       CAST(delivered AS DOUBLE) / (delivered + failed) AS success_rate
FROM m WHERE delivered + failed > 0
"""

ORDER_TIMELINE_SQL = f"""
WITH {_EVENTS.strip()}
SELECT ShipmentRequestId AS request_id,
       list({{'event_id': Id, 'created_time': CreatedTime, 'status_key': status_key,
              'state_key': state_key, 'shipper_id': ShipperId}} ORDER BY CreatedTime, Id) AS events,
       CAST(COUNT(*) AS INTEGER) AS event_count, MIN(CreatedTime) AS first_time,
       MAX(CreatedTime) AS last_time
FROM ev WHERE ShipmentRequestId IS NOT NULL GROUP BY 1
"""

TOP_SENDERS_BY_MONTH_SQL = f"""
WITH {_SPINE_REQUESTS.strip()}, {_RESOLVED_SENDER.strip()},
counts AS (
    SELECT strftime(request_time, '%Y-%m') AS month, sender.sender_id, COUNT(*) AS requests
    FROM spine_requests JOIN sender ON sender.group_id = spine_requests.GroupShipmentId
    WHERE sender.sender_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, sender_id, requests FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY requests DESC, sender_id) AS rank
    FROM counts)
WHERE rank <= 20
"""

RETURN_RATE_BY_PARTNER_SQL = f"""
WITH {_SPINE_REQUESTS.strip()},
returned AS (
    SELECT DISTINCT ShipmentRequestId AS rid FROM tracking_events
    WHERE lower(rtrim(Status)) = 'returned'
)
SELECT partner_id, strftime(request_time, '%Y-%m') AS month, COUNT(*) AS requests,
       COUNT(returned.rid) AS returned, CAST(COUNT(returned.rid) AS DOUBLE) / COUNT(*) AS return_rate
FROM spine_requests LEFT JOIN returned ON returned.rid = spine_requests.request_id
GROUP BY 1, 2
"""

CARRIER_SHARE_BY_MONTH_SQL = f"""
WITH {_carrier_events("TIMESTAMP '2022-01-01 00:00:00'").strip()},
assign AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_code ORDER BY CreatedTime, Id) AS rn
        FROM c_ev WHERE s IN ('active', '3pls_picking'))
    WHERE rn = 1
), named AS (
    SELECT strftime(a.CreatedTime, '%Y-%m') AS month,
           CASE WHEN lower(u.Name) LIKE '%ghn%' THEN 'GHN'
                WHEN lower(u.Name) LIKE '%ninjavan%' THEN 'NJV' ELSE u.Name END AS carrier
    FROM assign a LEFT JOIN app_users u ON u.Id = a.ShipperId
)
SELECT month, carrier, COUNT(*) AS orders,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY month) AS share
FROM named GROUP BY 1, 2
"""

COD_BY_SENDER_MONTH_SQL = f"""
WITH {_RANKED.strip()}, {_DELIVERED.strip()}, {_RESOLVED_SENDER.strip()}
SELECT sender.sender_id, strftime(d.delivered_time, '%Y-%m') AS month,
       COUNT(*) AS delivered_orders, SUM(d.COD) AS cod_total
FROM delivered_requests d LEFT JOIN sender ON sender.group_id = d.GroupShipmentId
GROUP BY 1, 2
"""

DELIVERY_LEAD_TIME_BY_CITY_SQL = f"""
WITH {_RANKED.strip()}, {_DELIVERED.strip()},
lt AS (
    SELECT PickupCity AS city, strftime(CreatedTime, '%Y-%m') AS month,
           (epoch_us(delivered_time) - epoch_us(CreatedTime)) / 3600000000.0 AS lead_hours
    FROM delivered_requests
)
SELECT city, month, COUNT(*) AS delivered, AVG(lead_hours) AS avg_lead_hours,
       MAX(lead_hours) AS max_lead_hours
FROM lt GROUP BY 1, 2
"""

PICKUP_SLA_COMPLIANCE_MONTHLY_SQL = f"""
WITH {_PICKED_UP.strip()},
r AS (
    SELECT Id, CreatedTime, {_tier('ServiceType')} AS tier FROM shipment_requests
    WHERE CreatedTime >= TIMESTAMP '2022-01-01 00:00:00'
), due AS (
    SELECT r.*, {_pickup_deadline('CreatedTime', 'tier')} AS expected, picked.picked_up_time AS picked
    FROM r LEFT JOIN picked ON picked.rid = r.Id
)
SELECT strftime(CreatedTime, '%Y-%m') AS month, tier, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE picked <= expected) AS on_time,
       COUNT(*) FILTER (WHERE picked > expected) AS late,
       COUNT(*) FILTER (WHERE picked IS NULL) AS not_picked,
       CAST(COUNT(*) FILTER (WHERE picked <= expected) AS DOUBLE) / COUNT(*) AS on_time_rate
FROM due WHERE expected IS NOT NULL
GROUP BY 1, 2
"""

LATEST_STATUS_INCREMENTAL_UPSERT_SQL = """
WITH keyed AS (
    SELECT l.OrderCode AS order_code, t.Id AS event_id, t.CreatedTime AS created_time,
           t.Status AS status
    FROM tracking_events t JOIN shipment_legs l ON l.Id = t.ShipmentId
    WHERE l.OrderCode IS NOT NULL
)
SELECT order_code, event_id, created_time, status,
       CASE WHEN created_time >= TIMESTAMP '2023-01-01 00:00:00' THEN 'source' ELSE 'target' END
           AS origin
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_code ORDER BY created_time DESC, event_id DESC)
              AS rn
    FROM keyed)
WHERE rn = 1
"""

STREAMING_LATEST_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT ON (Id) * FROM tracking_events WHERE ShipmentRequestId IS NOT NULL
            ORDER BY Id)
SELECT ShipmentRequestId AS request_id, MAX(Id) AS last_event_id,
       arg_max(Status, Id) AS status, arg_max(CreatedTime, Id) AS created_time,
       COUNT(*) AS event_count
FROM ev GROUP BY 1
"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""
WITH {_EVENTS.strip()}
SELECT date_trunc('hour', CreatedTime) AS hour, status_key, COUNT(*) AS events
FROM ev GROUP BY 1, 2
"""

COD_PAYOUT_OUTSTANDING_SQL = f"""
WITH {_RANKED.strip()}, {_DELIVERED.strip()}, {_RESOLVED_SENDER.strip()},
paid AS (
    SELECT l.ShipmentRequestId AS request_id FROM tracking_events e JOIN shipment_legs l ON l.Id = e.ShipmentId
    WHERE lower(rtrim(e.Status)) = 'completed' AND lower(rtrim(e.State)) = 'ispaidcodtocustomer'
)
SELECT s.sender_id, COUNT(*) AS outstanding_orders, SUM(r.COD) AS outstanding_cod,
       MIN(d.delivered_time) AS oldest_delivery,
       CAST(date_diff('day', CAST(MIN(d.delivered_time) AS DATE), DATE '2023-07-01') AS INTEGER) AS oldest_days
FROM shipment_requests r JOIN delivered d ON d.order_code = r.OrderCode
LEFT JOIN sender s ON s.group_id = r.GroupShipmentId
WHERE r.DataStatus IS DISTINCT FROM 2 AND r.COD > 0 AND r.Id NOT IN (SELECT request_id FROM paid)
GROUP BY 1
"""

TRIP_SETTLEMENT_SQL = """
WITH leg AS (
    SELECT Id, ShipmentRequestId AS rid, GroupShipmentId AS trip_id FROM shipment_legs
    WHERE lower(rtrim(ShipmentType)) = 'delivery' AND DataStatus IS DISTINCT FROM 2 AND GroupShipmentId IS NOT NULL
), completion AS (
    SELECT leg.*, e.CreatedTime FROM leg JOIN tracking_events e ON e.ShipmentId = leg.Id
    WHERE lower(rtrim(e.Status)) = 'completed' AND e.State IS NULL
), judged AS (
    SELECT leg.*, CASE
        WHEN Id IN (SELECT Id FROM completion) THEN 'delivered'
        WHEN EXISTS (SELECT 1 FROM tracking_events e WHERE e.ShipmentId = leg.Id
                     AND lower(rtrim(e.Status)) = 'sendunsuccessful') THEN 'failed'
        ELSE 'open' END AS outcome
    FROM leg
), cash AS (
    SELECT trip_id, SUM(COALESCE(r.COD, 0)) AS total
    FROM (SELECT DISTINCT trip_id, rid FROM completion) c JOIN shipment_requests r ON r.Id = c.rid GROUP BY 1
), times AS (
    SELECT trip_id, MIN(CreatedTime) AS first_delivery, MAX(CreatedTime) AS last_delivery FROM completion GROUP BY 1
), rider AS (
    SELECT GroupShipmentId AS trip_id, MIN(UserId) AS rider_id FROM trip_riders WHERE IsSelected = 1 GROUP BY 1
)
SELECT j.trip_id, rider.rider_id, u.Name AS rider_name,
       COUNT(*) FILTER (WHERE outcome = 'delivered') AS delivered_legs,
       COUNT(*) FILTER (WHERE outcome = 'failed') AS failed_legs,
       COUNT(*) FILTER (WHERE outcome = 'open') AS open_legs,
       COALESCE(ANY_VALUE(cash.total), 0) AS cash_collected,
       ANY_VALUE(first_delivery) AS first_delivery, ANY_VALUE(last_delivery) AS last_delivery
FROM judged j LEFT JOIN cash ON cash.trip_id = j.trip_id LEFT JOIN times ON times.trip_id = j.trip_id
LEFT JOIN rider ON rider.trip_id = j.trip_id LEFT JOIN app_users u ON u.Id = rider.rider_id
GROUP BY 1, 2, 3
"""

REPORT_SQL = {
    "trip_settlement": TRIP_SETTLEMENT_SQL,
    "cod_payout_outstanding": COD_PAYOUT_OUTSTANDING_SQL,
    "daily_status_snapshot": DAILY_STATUS_SNAPSHOT_SQL,
    "aging_open_orders": AGING_OPEN_ORDERS_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "rider_daily_workload": RIDER_DAILY_WORKLOAD_SQL,
    "delivery_success_by_rider_month": DELIVERY_SUCCESS_BY_RIDER_MONTH_SQL,
    "order_timeline": ORDER_TIMELINE_SQL,
    "top_senders_by_month": TOP_SENDERS_BY_MONTH_SQL,
    "return_rate_by_partner": RETURN_RATE_BY_PARTNER_SQL,
    "carrier_share_by_month": CARRIER_SHARE_BY_MONTH_SQL,
    "cod_by_sender_month": COD_BY_SENDER_MONTH_SQL,
    "delivery_lead_time_by_city": DELIVERY_LEAD_TIME_BY_CITY_SQL,
    "pickup_sla_compliance_monthly": PICKUP_SLA_COMPLIANCE_MONTHLY_SQL,
    "latest_status_incremental_upsert": LATEST_STATUS_INCREMENTAL_UPSERT_SQL,
    "streaming_latest_status": STREAMING_LATEST_STATUS_SQL,
    "streaming_hourly_event_counts": STREAMING_HOURLY_EVENT_COUNTS_SQL,
}
