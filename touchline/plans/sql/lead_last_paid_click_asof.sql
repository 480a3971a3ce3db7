-- Each lead with its visitor's latest paid click at or before it (smallest UTM on ties).
WITH cand AS (
    SELECT l.lead_id, s.visit_date, s.source, s.medium, s.campaign
    FROM leads AS l
    JOIN sessions AS s
      ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
     AND s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY l.lead_id
        ORDER BY s.visit_date DESC, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
    ) = 1
)
SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, l.status_id,
       c.visit_date, c.source AS utm_source, c.medium AS utm_medium, c.campaign AS utm_campaign
FROM leads AS l LEFT JOIN cand AS c ON c.lead_id = l.lead_id
