"""Reference SQL (DuckDB dialect) for the integrity checks of the operational tables."""

SOURCE_DATA_AUDIT_SQL = """
SELECT 'request_without_group' AS check_name, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE GroupShipmentId NOT IN (SELECT Id FROM request_groups)) AS violations
FROM shipment_requests
UNION ALL SELECT 'leg_without_request', COUNT(*),
       COUNT(*) FILTER (WHERE ShipmentRequestId NOT IN (SELECT Id FROM shipment_requests)) FROM shipment_legs
UNION ALL SELECT 'event_without_leg', COUNT(DISTINCT Id),
       COUNT(DISTINCT Id) FILTER (WHERE ShipmentId NOT IN (SELECT Id FROM shipment_legs))
FROM tracking_events WHERE ShipmentId IS NOT NULL
UNION ALL SELECT 'leg_before_request', COUNT(*), COUNT(*) FILTER (WHERE l.CreatedTime < r.CreatedTime)
FROM shipment_legs l JOIN shipment_requests r ON r.Id = l.ShipmentRequestId
UNION ALL SELECT 'live_leg_of_deleted_request', COUNT(*), COUNT(*) FILTER (WHERE l.DataStatus IS DISTINCT FROM 2)
FROM shipment_legs l JOIN shipment_requests r ON r.Id = l.ShipmentRequestId WHERE r.DataStatus = 2
UNION ALL SELECT 'shared_order_code', COUNT(*), COUNT(*) FILTER (WHERE n > 1)
FROM (SELECT COUNT(*) OVER (PARTITION BY OrderCode) AS n FROM shipment_requests WHERE OrderCode IS NOT NULL)
UNION ALL SELECT 'several_selected_riders', COUNT(*), COUNT(*) FILTER (WHERE n > 1)
FROM (SELECT COUNT(DISTINCT UserId) FILTER (WHERE IsSelected = 1) AS n FROM trip_riders GROUP BY GroupShipmentId)
"""

REPORT_SQL = {"source_data_audit": SOURCE_DATA_AUDIT_SQL}
