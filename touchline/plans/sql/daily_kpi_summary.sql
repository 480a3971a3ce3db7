-- Per day: visits, leads, won leads, won revenue (by creation day) and spend.
WITH days AS (
    SELECT CAST(visit_date AS DATE) AS day FROM sessions WHERE visit_date IS NOT NULL
    UNION SELECT CAST(created_at AS DATE) FROM leads WHERE created_at IS NOT NULL
    UNION SELECT CAST(campaign_date AS DATE) FROM ya_ads WHERE campaign_date IS NOT NULL
    UNION SELECT CAST(campaign_date AS DATE) FROM vk_ads WHERE campaign_date IS NOT NULL
), v AS (
    SELECT CAST(visit_date AS DATE) AS day, count(*) AS visits FROM sessions GROUP BY 1
), l AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS leads,
           count(*) FILTER (WHERE status_id = 142) AS won_leads,
           sum(amount) FILTER (WHERE status_id = 142) AS revenue
    FROM leads GROUP BY 1
), s AS (
    SELECT CAST(campaign_date AS DATE) AS day, sum(daily_spent) AS spend
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY 1
)
SELECT d.day, coalesce(v.visits, 0) AS visits, coalesce(l.leads, 0) AS leads,
       coalesce(l.won_leads, 0) AS won_leads, CAST(coalesce(l.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(s.spend, 0) AS BIGINT) AS spend
FROM days AS d
LEFT JOIN v ON v.day = d.day LEFT JOIN l ON l.day = d.day LEFT JOIN s ON s.day = d.day
