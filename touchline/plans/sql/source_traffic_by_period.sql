-- Visits and distinct visitors per source and day, ISO week (Monday) and month.
WITH v AS (SELECT source, visitor_id, CAST(visit_date AS DATE) AS d FROM sessions WHERE visit_date IS NOT NULL)
SELECT source, 'day' AS grain, d AS period_start, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM v GROUP BY 1, 2, 3
UNION ALL
SELECT source, 'week', CAST(date_trunc('week', d) AS DATE), count(*), count(DISTINCT visitor_id)
FROM v GROUP BY 1, 2, 3
UNION ALL
SELECT source, 'month', CAST(date_trunc('month', d) AS DATE), count(*), count(DISTINCT visitor_id)
FROM v GROUP BY 1, 2, 3
