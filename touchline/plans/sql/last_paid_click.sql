-- Attribution pairs: latest paid visit per visitor and UTM x each lead of the visitor,
-- lead fields blanked unless the visit came at or before the lead.
WITH touch AS (
    SELECT visitor_id, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
           max(visit_date) AS visit_date
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY ALL
), paired AS (
    SELECT t.*, l.lead_id AS l_id, l.created_at AS l_at, l.amount AS l_amount,
           l.closing_reason AS l_reason, l.status_id AS l_status,
           coalesce(t.visit_date <= l.created_at, false) AS keep
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
)
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign,
       if(keep, l_id, NULL) AS lead_id, if(keep, l_at, NULL) AS created_at,
       if(keep, l_amount, NULL) AS amount, if(keep, l_reason, NULL) AS closing_reason,
       if(keep, l_status, NULL) AS status_id
FROM paired
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST
