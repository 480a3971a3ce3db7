-- Each won lead and its amount split equally over its distinct earlier paid clicks.
WITH t AS (
    SELECT DISTINCT * FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, t.source, t.medium, t.campaign,
           count(*) OVER (PARTITION BY l.lead_id) AS n
    FROM leads AS l JOIN t ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
    WHERE l.status_id = 142
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(1.0 / n) AS credited_leads, sum(amount * 1.0 / n) AS credited_revenue
FROM pairs GROUP BY 1, 2, 3
