-- Per UTM: won revenue credited once to the visitor's last paid click, and all spend.
WITH touch AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
), won AS (
    SELECT t.utm_source, t.utm_medium, t.utm_campaign,
           sum(l.amount) FILTER (WHERE l.status_id = 142 AND t.visit_date <= l.created_at) AS revenue,
           count(*) FILTER (WHERE l.status_id = 142 AND t.visit_date <= l.created_at) AS won_leads
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
    GROUP BY 1, 2, 3
), cost AS (
    SELECT utm_source, utm_medium, utm_campaign, sum(daily_spent) AS cost
    FROM (SELECT * FROM ya_ads UNION ALL SELECT * FROM vk_ads)
    GROUP BY 1, 2, 3
)
SELECT coalesce(w.utm_source, c.utm_source) AS utm_source,
       coalesce(w.utm_medium, c.utm_medium) AS utm_medium,
       coalesce(w.utm_campaign, c.utm_campaign) AS utm_campaign,
       CAST(coalesce(w.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(w.won_leads, 0) AS BIGINT) AS won_leads,
       CAST(coalesce(c.cost, 0) AS BIGINT) AS cost,
       CAST(coalesce(w.revenue, 0) - coalesce(c.cost, 0) AS BIGINT) AS profit
FROM won AS w
FULL JOIN cost AS c
  ON w.utm_source IS NOT DISTINCT FROM c.utm_source
 AND w.utm_medium IS NOT DISTINCT FROM c.utm_medium
 AND w.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
ORDER BY profit
