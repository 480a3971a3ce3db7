-- Each paid session picks up every distinct pooled spend row of its UTM, on any day.
WITH spend AS (
    SELECT DISTINCT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS d, total_cost
    FROM (
        SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
        FROM ya_ads GROUP BY ALL
        UNION ALL
        SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
        FROM vk_ads GROUP BY ALL
    )
)
SELECT CAST(s.visit_date AS DATE) AS visit_date, s.source, s.medium, s.campaign,
       CAST(sum(p.total_cost) AS BIGINT) AS total_cost
FROM sessions AS s
JOIN spend AS p
  ON p.utm_source = s.source AND p.utm_medium = s.medium AND p.utm_campaign = s.campaign
WHERE s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY 1, 2, 3, 4
HAVING sum(p.total_cost) > 0
ORDER BY visit_date
