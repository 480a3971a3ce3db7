-- Visits (rows with a visitor) per calendar day.
SELECT CAST(visit_date AS DATE) AS visit_day, count(visitor_id) AS visits FROM sessions GROUP BY 1
