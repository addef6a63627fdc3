"""Reference SQL (DuckDB dialect) for the reports on visitors over time.

Each constant states, over tables registered as views under their own names,
what the report of the same name returns. The test suite compares the two.
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH rows AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM web_sessions)),
touches AS (
    SELECT p.n, COALESCE(p.totals.totalTransactionRevenue, 0) AS revenue, s.n = p.n AS own,
           s.trafficSource.source AS source, COUNT(*) OVER (PARTITION BY p.n) AS touches,
           row_number() OVER (PARTITION BY p.n ORDER BY s.visitStartTime, s.visitId,
                              s.trafficSource.source NULLS FIRST) = 1 AS earliest
    FROM rows p JOIN rows s ON s.fullVisitorId = p.fullVisitorId
         AND s.visitStartTime BETWEEN p.visitStartTime - 2592000 AND p.visitStartTime
    WHERE p.totals.transactions >= 1)
SELECT source, CAST(SUM(CASE WHEN earliest THEN revenue ELSE 0 END) AS BIGINT) AS first_touch_revenue,
       CAST(SUM(CASE WHEN own THEN revenue ELSE 0 END) AS BIGINT) AS last_touch_revenue,
       SUM(revenue / touches) AS shared_revenue
FROM touches GROUP BY source
"""

ORDERED_PURCHASE_FUNNEL_SQL = """
WITH sessions AS (SELECT DISTINCT substr(date, 1, 6) AS month, fullVisitorId AS visitor, hits FROM web_sessions),
numbered AS (SELECT row_number() OVER () AS n, * FROM sessions),
actions AS (SELECT n, month, visitor, h.hit.hitNumber AS place, h.hit.eCommerceAction.action_type AS action
            FROM numbered, UNNEST(hits) AS h(hit)),
reached AS (
    SELECT month, visitor, 1 AS step FROM actions WHERE action = '2' AND place IS NOT NULL
    UNION SELECT a.month, a.visitor, 2 FROM actions a JOIN actions b USING (n)
        WHERE a.action = '2' AND b.action = '3' AND a.place < b.place
    UNION SELECT a.month, a.visitor, 3 FROM actions a JOIN actions b USING (n) JOIN actions c USING (n)
        WHERE a.action = '2' AND b.action = '3' AND c.action = '6' AND a.place < b.place AND b.place < c.place),
counts AS (
    SELECT m.month, s.step, s.action_type, COUNT(DISTINCT r.visitor) AS visitors
    FROM (SELECT DISTINCT month FROM sessions) m CROSS JOIN (VALUES (1, '2'), (2, '3'), (3, '6')) s(step, action_type)
    LEFT JOIN reached r ON r.month = m.month AND r.step = s.step GROUP BY ALL)
SELECT month, step, action_type, visitors,
       round(100.0 * visitors / NULLIF(first(visitors) OVER w, 0), 2) AS rate_of_first,
       round(100.0 * visitors / NULLIF(lag(visitors) OVER w, 0), 2) AS rate_of_previous
FROM counts WINDOW w AS (PARTITION BY month ORDER BY step)
"""

REVENUE_TREND_BY_SOURCE_SQL = """
WITH days AS (SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS day, trafficSource.source AS source,
                     totals.totalTransactionRevenue AS revenue FROM web_sessions),
periods AS (
    SELECT 'WEEK' AS time_type, strftime(day, '%Y%W') AS time, source, revenue,
           greatest(date_trunc('week', day), date_trunc('year', day)) AS start,
           least(date_trunc('week', day) + INTERVAL 7 DAY, date_trunc('year', day) + INTERVAL 1 YEAR) AS next FROM days
    UNION ALL SELECT 'MONTH', strftime(day, '%Y%m'), source, revenue, date_trunc('month', day),
           date_trunc('month', day) + INTERVAL 1 MONTH FROM days
    UNION ALL SELECT 'QUARTER', strftime(day, '%Y') || 'Q' || quarter(day), source, revenue, date_trunc('quarter', day),
           date_trunc('quarter', day) + INTERVAL 3 MONTH FROM days),
totals AS (SELECT time_type, time, source, start, next, CAST(SUM(revenue) AS BIGINT) AS revenue
           FROM periods GROUP BY ALL)
SELECT t.time_type, t.time, t.source, t.revenue, p.revenue AS previous_revenue,
       (t.revenue - p.revenue)::DOUBLE / NULLIF(p.revenue, 0) * 100 AS change_pct
FROM totals t LEFT JOIN totals p
     ON p.time_type = t.time_type AND p.next = t.start AND p.source IS NOT DISTINCT FROM t.source
"""

VISITOR_RETENTION_COHORTS_SQL = """
WITH months AS (SELECT DISTINCT fullVisitorId AS visitor, date_trunc('month', strptime(date, '%Y%m%d')) AS month
                FROM web_sessions),
cohorts AS (SELECT visitor, MIN(month) AS first FROM months GROUP BY visitor),
sizes AS (SELECT first, COUNT(*) AS cohort_size FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       cohort_size, COUNT(*) AS visitors, COUNT(*) / cohort_size AS retention
FROM months JOIN cohorts USING (visitor) JOIN sizes USING (first)
GROUP BY first, month, cohort_size
"""

PURCHASER_RFM_SCORES_SQL = """
WITH bought AS (
    SELECT fullVisitorId AS full_visitor_id,
           CAST(DATE '2017-08-01' - CAST(strptime(MAX(date), '%Y%m%d') AS DATE) AS INTEGER) AS recency_days,
           CAST(SUM(totals.transactions) AS BIGINT) AS orders,
           CAST(SUM(COALESCE(totals.totalTransactionRevenue, 0)) AS BIGINT) AS revenue
    FROM (SELECT DISTINCT * FROM web_sessions) WHERE totals.transactions >= 1 GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS monetary_score
FROM bought
"""

REPORT_SQL = {
    "purchase_attribution": PURCHASE_ATTRIBUTION_SQL,
    "ordered_purchase_funnel": ORDERED_PURCHASE_FUNNEL_SQL,
    "revenue_trend_by_source": REVENUE_TREND_BY_SOURCE_SQL,
    "visitor_retention_cohorts": VISITOR_RETENTION_COHORTS_SQL,
    "purchaser_rfm_scores": PURCHASER_RFM_SCORES_SQL,
}
