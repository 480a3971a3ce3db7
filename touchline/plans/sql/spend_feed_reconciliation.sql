-- Per feed and day: rows, distinct rows, spend and anomaly counts.
WITH f AS (
    SELECT 'ya_ads' AS feed, * FROM ya_ads UNION ALL SELECT 'vk_ads', * FROM vk_ads
), c AS (
    SELECT feed, CAST(campaign_date AS DATE) AS day, daily_spent, campaign_date, count(*) AS n
    FROM f GROUP BY feed, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent
)
SELECT feed, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(daily_spent * n), 0) AS BIGINT) AS spend,
       CAST(coalesce(sum(n) FILTER (WHERE daily_spent = 0), 0) AS BIGINT) AS zero_rows,
       CAST(coalesce(sum(n) FILTER (WHERE daily_spent < 0), 0) AS BIGINT) AS negative_rows,
       CAST(coalesce(sum(n) FILTER (WHERE daily_spent IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (WHERE campaign_date <> CAST(CAST(campaign_date AS DATE) AS TIMESTAMP)), 0) AS BIGINT) AS timed_rows
FROM c GROUP BY feed, day
