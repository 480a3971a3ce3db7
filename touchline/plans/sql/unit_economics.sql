-- Cost per visitor, lead and purchase and ROI of each daily campaign row; integer division.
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
           count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count,
           count(lead_id) FILTER (WHERE status_id = 142) AS purchases_count,
           CAST(sum(amount) FILTER (WHERE status_id = 142) AS BIGINT) AS revenue
    FROM pairs
    GROUP BY ALL
), spend AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS day,
           CAST(sum(daily_spent) AS BIGINT) AS cost
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
    GROUP BY ALL
), daily AS (
    SELECT f.*, s.cost AS total_cost
    FROM funnel AS f
    LEFT JOIN spend AS s
      ON s.utm_source = f.utm_source AND s.utm_medium = f.utm_medium
     AND s.utm_campaign = f.utm_campaign AND s.day = f.visit_date
)
SELECT visit_date, utm_source AS source, utm_medium AS medium, utm_campaign AS campaign,
       coalesce(total_cost, 0) // nullif(visitors_count, 0) AS cpu,
       CASE WHEN leads_count = 0 THEN 0 ELSE coalesce(total_cost, 0) // leads_count END AS cpl,
       CASE WHEN purchases_count = 0 THEN 0 ELSE coalesce(total_cost, 0) // purchases_count END AS cppu,
       CASE WHEN total_cost = 0 THEN 0
            ELSE (coalesce(revenue, 0) - total_cost) * 100 // total_cost END AS roi
FROM daily
