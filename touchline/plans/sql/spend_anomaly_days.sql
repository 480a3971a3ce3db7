-- Campaign days whose spend is over twice, or under half, the median of the 14 days before (7+ days of history).
WITH daily AS (
    SELECT utm_source, utm_medium, utm_campaign, CAST(campaign_date AS DATE) AS spend_day,
           sum(daily_spent) AS spend
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
    GROUP BY ALL
    HAVING sum(daily_spent) IS NOT NULL
), scored AS (
    SELECT *,
           median(spend) OVER w AS baseline_median,
           count(spend) OVER w AS history_days
    FROM daily
    WINDOW w AS (
        PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY spend_day
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
), flagged AS (
    SELECT *,
           CASE WHEN spend > 2.0 * baseline_median THEN 'spike'
                WHEN spend * 2.0 < baseline_median THEN 'drop' END AS direction
    FROM scored
    WHERE history_days >= 7
)
SELECT utm_source, utm_medium, utm_campaign, spend_day, spend, baseline_median, history_days, direction,
       CASE WHEN baseline_median <> 0 THEN spend / baseline_median END AS ratio
FROM flagged
WHERE direction IS NOT NULL
