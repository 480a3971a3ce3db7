-- Cumulative spend per UTM through its days and the share of its total spent so far.
WITH d AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS day,
           CAST(coalesce(sum(daily_spent), 0) AS BIGINT) AS daily_spend
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY ALL
)
SELECT utm_source, utm_medium, utm_campaign, day, daily_spend,
       CAST(sum(daily_spend) OVER w AS BIGINT) AS cumulative_spend,
       sum(daily_spend) OVER w / nullif(sum(daily_spend) OVER (PARTITION BY utm_source, utm_medium, utm_campaign), 0) AS share_to_date
FROM d
WINDOW w AS (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
