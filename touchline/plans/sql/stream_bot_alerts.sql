-- Visitors with more than 20 visits in a clock hour.
SELECT visitor_id, date_trunc('hour', visit_date) AS hour_start, count(*) AS visits
FROM sessions WHERE visit_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 20
