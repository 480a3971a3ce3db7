-- 40% to the first and last earlier paid click of each won lead, 20% over the middle.
WITH t AS (
    SELECT DISTINCT * FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, t.source, t.medium, t.campaign,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY t.visit_date, t.source NULLS LAST,
                              t.medium NULLS LAST, t.campaign NULLS LAST, t.landing_page NULLS LAST, t.content NULLS LAST) AS k,
           count(*) OVER (PARTITION BY l.lead_id) AS n
    FROM leads AS l JOIN t ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
    WHERE l.status_id = 142
), shares AS (
    SELECT *, CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
                   WHEN k = 1 OR k = n THEN 0.4 ELSE 0.2 / (n - 2) END AS f
    FROM pairs
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(f) AS credited_leads, sum(f * amount) AS credited_revenue
FROM shares GROUP BY 1, 2, 3
