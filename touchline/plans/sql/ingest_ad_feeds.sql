-- Both feeds' rows labelled with the feed and the spend day.
SELECT 'ya_ads' AS feed, *, CAST(campaign_date AS DATE) AS spend_day FROM ya_ads
UNION ALL
SELECT 'vk_ads' AS feed, *, CAST(campaign_date AS DATE) AS spend_day FROM vk_ads
