-- Per paid channel, least-squares fit of ln(1 + visits) on ln(spend) over days with spend.
WITH spend AS (
    SELECT utm_source, utm_medium, CAST(campaign_date AS DATE) AS day, sum(daily_spent) AS spend
    FROM (SELECT utm_source, utm_medium, campaign_date, daily_spent FROM ya_ads
          UNION ALL
          SELECT utm_source, utm_medium, campaign_date, daily_spent FROM vk_ads)
    GROUP BY ALL
    HAVING sum(daily_spent) > 0
), visits AS (
    SELECT source AS utm_source, medium AS utm_medium, CAST(visit_date AS DATE) AS day, count(*) AS visits
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT s.utm_source, s.utm_medium, ln(CAST(s.spend AS DOUBLE)) AS x, ln(1 + coalesce(v.visits, 0)) AS y
    FROM spend AS s
    LEFT JOIN visits AS v ON v.utm_source = s.utm_source AND v.utm_medium = s.utm_medium AND v.day = s.day
)
SELECT utm_source, utm_medium, count(*) AS days,
       regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM points
GROUP BY utm_source, utm_medium
HAVING count(*) >= 3
