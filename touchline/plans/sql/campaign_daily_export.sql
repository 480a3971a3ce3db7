-- First fifteen rows of the daily campaign table in its order.
WITH touch AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
), pairs AS (
    SELECT t.visitor_id, t.utm_source, t.utm_medium, t.utm_campaign, CAST(t.visit_date AS DATE) AS visit_date,
           if(t.visit_date <= l.created_at, l.lead_id, NULL) AS lead_id,
           if(t.visit_date <= l.created_at, l.amount, NULL) AS amount,
           if(t.visit_date <= l.created_at, l.status_id, NULL) AS status_id
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
), funnel AS (
    SELECT visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count, count(lead_id) AS leads_count,
           count(lead_id) FILTER (WHERE status_id = 142) AS purchases_count,
           sum(amount) FILTER (WHERE status_id = 142) AS revenue
    FROM pairs GROUP BY ALL
), spend AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS day, sum(daily_spent) AS cost
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY ALL
)
SELECT f.visit_date, f.utm_source, f.utm_medium, f.utm_campaign, s.cost AS total_cost,
       f.visitors_count, f.leads_count, f.purchases_count, f.revenue
FROM funnel AS f
LEFT JOIN spend AS s
  ON s.utm_source = f.utm_source AND s.utm_medium = f.utm_medium
 AND s.utm_campaign = f.utm_campaign AND s.day = f.visit_date
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS LAST,
         utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST
LIMIT 15
