-- Latest paid visit per visitor and UTM.
SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       max(visit_date) AS visit_date
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY ALL
