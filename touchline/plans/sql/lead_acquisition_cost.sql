WITH clicks AS (
  SELECT row_number() OVER () AS click, * FROM (
    SELECT DISTINCT * FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
  )
), spend AS (
  SELECT utm_source, utm_medium, utm_campaign, campaign_date::DATE AS day, sum(daily_spent) AS spent
  FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads) GROUP BY ALL
), per_day AS (
  SELECT source, medium, campaign, visit_date::DATE AS day, count(*) AS n FROM clicks GROUP BY ALL
), charged AS (
  SELECT c.click, c.source, c.medium, c.campaign, c.visit_date::DATE AS day, l.lead_id,
    row_number() OVER (PARTITION BY c.click ORDER BY l.created_at, l.lead_id) AS place
  FROM clicks c JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date
), costs AS (
  SELECT lead_id, count(*) AS clicks, sum(spent / n) AS ad_cost
  FROM charged c JOIN per_day p USING (source, medium, campaign, day)
  LEFT JOIN spend s ON s.utm_source = source AND s.utm_medium = medium AND s.utm_campaign = campaign AND s.day = c.day
  WHERE place = 1 GROUP BY lead_id
), uncosted AS (
  -- Clicks without a campaign match no spend, but count.
  SELECT lead_id, count(*) AS clicks FROM charged WHERE place = 1 GROUP BY lead_id
)
SELECT lead_id, visitor_id, created_at, status_id, amount, coalesce(u.clicks, 0) AS clicks, coalesce(ad_cost, 0) AS ad_cost
FROM leads LEFT JOIN uncosted u USING (lead_id) LEFT JOIN costs USING (lead_id)
