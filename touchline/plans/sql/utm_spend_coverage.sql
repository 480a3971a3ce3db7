-- Paid visits and spend per UTM and day, with which sides exist.
WITH v AS (
    SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, CAST(visit_date AS DATE) AS day,
           count(*) AS visits
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
    GROUP BY ALL
), s AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS day,
           CAST(sum(daily_spent) AS BIGINT) AS spend, true AS present
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY ALL
)
SELECT coalesce(v.utm_source, s.utm_source) AS utm_source, coalesce(v.utm_medium, s.utm_medium) AS utm_medium,
       coalesce(v.utm_campaign, s.utm_campaign) AS utm_campaign, coalesce(v.day, s.day) AS day,
       coalesce(v.visits, 0) AS visits, s.spend,
       v.visits IS NOT NULL AS has_visits, coalesce(s.present, false) AS has_spend
FROM v FULL JOIN s
  ON v.utm_source IS NOT DISTINCT FROM s.utm_source AND v.utm_medium IS NOT DISTINCT FROM s.utm_medium
 AND v.utm_campaign IS NOT DISTINCT FROM s.utm_campaign AND v.day IS NOT DISTINCT FROM s.day
