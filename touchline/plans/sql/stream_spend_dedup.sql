-- Distinct rows of each feed, labelled with the feed.
SELECT DISTINCT 'ya_ads' AS feed, * FROM ya_ads
UNION ALL
SELECT DISTINCT 'vk_ads' AS feed, * FROM vk_ads
