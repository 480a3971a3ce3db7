-- 100 x leads / visits per day, one decimal, halves away from zero, computed in integers.
WITH l AS (
    SELECT CAST(created_at AS DATE) AS day1, count(lead_id) AS n FROM leads GROUP BY 1
), v AS (
    SELECT CAST(visit_date AS DATE) AS day1, count(visitor_id) AS n FROM sessions GROUP BY 1
)
SELECT l.day1,
       CAST((2000 * l.n + v.n) // nullif(2 * v.n, 0) AS DOUBLE) / 10 AS clicks_to_lead_conversion
FROM l JOIN v ON l.day1 = v.day1
ORDER BY l.day1
