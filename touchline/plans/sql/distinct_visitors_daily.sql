-- Daily visits, distinct visitors and distinct paid visitors.
SELECT CAST(visit_date AS DATE) AS visit_day, count(*) AS visits, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_visitors
FROM sessions
WHERE visit_date IS NOT NULL
GROUP BY 1
