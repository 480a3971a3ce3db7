-- Earliest visit per visitor and UTM, paid or not.
SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       min(visit_date) AS visit_date
FROM sessions
GROUP BY ALL
