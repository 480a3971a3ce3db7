-- The one last paid click per visitor x each lead of the visitor, masked, click day as date.
WITH touch AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
), paired AS (
    SELECT t.*, l.lead_id AS l_id, l.created_at AS l_at, l.amount AS l_amount,
           l.closing_reason AS l_reason, l.status_id AS l_status,
           coalesce(t.visit_date <= l.created_at, false) AS keep
    FROM touch AS t LEFT JOIN leads AS l ON l.visitor_id = t.visitor_id
)
SELECT visitor_id, utm_source, utm_medium, utm_campaign, CAST(visit_date AS DATE) AS visit_date,
       if(keep, l_id, NULL) AS lead_id, if(keep, l_at, NULL) AS created_at,
       if(keep, l_amount, NULL) AS amount, if(keep, l_reason, NULL) AS closing_reason,
       if(keep, l_status, NULL) AS status_id
FROM paired
