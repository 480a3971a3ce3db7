-- Spend per channel (source, medium) and day over both feeds.
SELECT utm_source, utm_medium, CAST(campaign_date AS DATE) AS spend_day,
       CAST(sum(daily_spent) AS BIGINT) AS spend, count(*) AS ad_rows, count(DISTINCT utm_campaign) AS campaigns
FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
GROUP BY 1, 2, 3
ORDER BY spend_day
