-- Visits per calendar day as 'YYYY-MM-DD' text.
SELECT count(visitor_id) AS visitor_number, strftime(CAST(visit_date AS DATE), '%Y-%m-%d') AS day_number
FROM sessions
GROUP BY 2
ORDER BY day_number ASC NULLS LAST
