-- Lead amounts of any status credited to the latest paid visit per UTM, per click day.
WITH touch AS (
    SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           max(visit_date) AS visit_date
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY ALL
)
SELECT t.utm_source, t.utm_medium, t.utm_campaign, CAST(t.visit_date AS DATE) AS last_date,
       CAST(coalesce(sum(if(t.visit_date <= l.created_at, l.amount, NULL)), 0) AS BIGINT) AS revenue
FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
GROUP BY 1, 2, 3, 4
