-- Cumulative whole-percent share of (first UTM visit, later won lead) pairs by lag in days.
WITH first_touch AS (
    SELECT visitor_id, source, medium, campaign, min(visit_date) AS visit_date
    FROM sessions
    GROUP BY ALL
), lags AS (
    SELECT CAST(CAST(l.created_at AS DATE) - CAST(t.visit_date AS DATE) AS INTEGER) AS datediff
    FROM first_touch AS t
    JOIN leads AS l ON l.visitor_id = t.visitor_id AND t.visit_date < l.created_at
    WHERE l.status_id = 142 AND l.lead_id IS NOT NULL
), hist AS (
    SELECT datediff, count(*) AS n FROM lags GROUP BY datediff
), curve AS (
    SELECT datediff, sum(n) OVER (ORDER BY datediff) AS closed, sum(n) OVER () AS total FROM hist
)
SELECT datediff, CAST((200 * closed + total) // (2 * total) AS BIGINT) AS closed_leads_percent
FROM curve
