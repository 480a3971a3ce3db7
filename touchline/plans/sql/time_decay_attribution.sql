-- Each won lead split over earlier paid clicks with weights halving every 7 days.
WITH t AS (
    SELECT DISTINCT * FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, t.source, t.medium, t.campaign,
           pow(2.0, -(epoch(l.created_at) - epoch(t.visit_date)) / (7 * 86400.0)) AS w
    FROM leads AS l JOIN t ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
    WHERE l.status_id = 142
), shares AS (
    SELECT *, w / sum(w) OVER (PARTITION BY lead_id) AS f FROM pairs
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(f) AS credited_leads, sum(f * amount) AS credited_revenue
FROM shares GROUP BY 1, 2, 3
