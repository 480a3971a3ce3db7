-- Calendar days from each first UTM visit to each strictly later won lead of the visitor.
WITH first_touch AS (
    SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           min(visit_date) AS visit_date
    FROM sessions
    GROUP BY ALL
)
SELECT t.visitor_id, t.utm_source, t.utm_medium, t.utm_campaign, l.lead_id,
       CAST(CAST(l.created_at AS DATE) - CAST(t.visit_date AS DATE) AS INTEGER) AS datediff
FROM first_touch AS t
JOIN leads AS l ON l.visitor_id = t.visitor_id AND t.visit_date < l.created_at
WHERE l.status_id = 142 AND l.lead_id IS NOT NULL
