-- Trailing 7-day spend, attributed won revenue and ROI per channel (source, medium).
WITH touch AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
), rev AS (
    SELECT t.utm_source, t.utm_medium, CAST(t.visit_date AS DATE) AS day,
           sum(l.amount) FILTER (WHERE t.visit_date <= l.created_at AND l.status_id = 142) AS revenue
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
    GROUP BY 1, 2, 3
), sp AS (
    SELECT utm_source, utm_medium, CAST(campaign_date AS DATE) AS day, sum(daily_spent) AS spend
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY 1, 2, 3
), daily AS (
    SELECT utm_source, utm_medium, day, coalesce(sum(spend), 0) AS spend, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT utm_source, utm_medium, day, spend, NULL AS revenue FROM sp
          UNION ALL SELECT utm_source, utm_medium, day, NULL, revenue FROM rev)
    GROUP BY 1, 2, 3
), rolled AS (
    SELECT utm_source, utm_medium, day,
           sum(spend) OVER w AS spend_7d, sum(revenue) OVER w AS revenue_7d
    FROM daily
    WINDOW w AS (PARTITION BY utm_source, utm_medium ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT utm_source, utm_medium, day, CAST(spend_7d AS BIGINT) AS spend_7d, CAST(revenue_7d AS BIGINT) AS revenue_7d,
       CASE WHEN spend_7d <> 0 THEN (revenue_7d - spend_7d) * 100.0 / spend_7d END AS roi_7d
FROM rolled
