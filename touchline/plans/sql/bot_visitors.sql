-- Visitors with at least 1% of all visit rows.
SELECT visitor_id, count(*) AS sessions, count(*) / (SELECT count(*) FROM sessions) AS share,
       count(DISTINCT CAST(visit_date AS DATE)) AS active_days,
       count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_sessions
FROM sessions
GROUP BY visitor_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sessions)
