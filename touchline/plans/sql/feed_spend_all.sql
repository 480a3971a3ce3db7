-- Per feed totals per UTM and stored timestamp, labelled with the day, pooled with repeats.
SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS campaign_date, total_cost
FROM (
    SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
    FROM ya_ads GROUP BY ALL
    UNION ALL
    SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS total_cost
    FROM vk_ads GROUP BY ALL
)
