-- Spend per UTM and calendar day over both feeds, repeats kept.
SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS date1,
       sum(daily_spent) AS daily_spent
FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
GROUP BY ALL
