-- Smallest lag whose cumulative share of (first UTM visit, won lead) pairs reaches 90%.
WITH first_touch AS (
    SELECT visitor_id, source, medium, campaign, min(visit_date) AS visit_date
    FROM sessions GROUP BY ALL
), lags AS (
    SELECT CAST(l.created_at AS DATE) - CAST(t.visit_date AS DATE) AS datediff
    FROM first_touch AS t
    JOIN leads AS l ON l.visitor_id = t.visitor_id AND t.visit_date < l.created_at
    WHERE l.status_id = 142 AND l.lead_id IS NOT NULL
), curve AS (
    SELECT datediff, sum(count(*)) OVER (ORDER BY datediff) AS closed FROM lags GROUP BY datediff
)
SELECT CAST((SELECT min(datediff) FROM curve WHERE closed * 10 >= 9 * (SELECT count(*) FROM lags)) AS INTEGER) AS days_to_90,
       (SELECT count(*) FROM lags) AS pairs
