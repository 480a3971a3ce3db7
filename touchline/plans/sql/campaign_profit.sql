-- Per UTM: attributed revenue (any status) and per-feed spend rows over days that have both.
WITH touch AS (
    SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           max(visit_date) AS visit_date
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY ALL
), revenue AS (
    SELECT t.utm_source, t.utm_medium, t.utm_campaign, CAST(t.visit_date AS DATE) AS d,
           coalesce(sum(if(t.visit_date <= l.created_at, l.amount, NULL)), 0) AS revenue
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
    GROUP BY 1, 2, 3, 4
), spend AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS d, total_cost
    FROM (
        SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
        FROM ya_ads GROUP BY ALL
        UNION ALL
        SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
        FROM vk_ads GROUP BY ALL
    )
)
SELECT r.utm_source, r.utm_medium, r.utm_campaign,
       CAST(sum(r.revenue) AS BIGINT) AS revenue,
       CAST(sum(s.total_cost) AS BIGINT) AS ad_cost,
       CAST(sum(r.revenue) - sum(s.total_cost) AS BIGINT) AS profit
FROM revenue AS r
JOIN spend AS s
  ON s.utm_source = r.utm_source AND s.utm_medium = r.utm_medium
 AND s.utm_campaign = r.utm_campaign AND s.d = r.d
GROUP BY 1, 2, 3
ORDER BY profit ASC NULLS LAST
