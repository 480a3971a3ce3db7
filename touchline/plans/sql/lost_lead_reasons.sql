-- Lost leads by channel and tidied closing reason, with the share of the channel's losses.
WITH touch AS (
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
QUALIFY row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
) = 1
), lost AS (
    SELECT CASE WHEN visit_date <= created_at THEN utm_source END AS utm_source,
           CASE WHEN visit_date <= created_at THEN utm_medium END AS utm_medium,
           nullif(nfc_normalize(lower(regexp_replace(closing_reason, '^\s+|\s+$', '', 'g'))), '') AS closing_reason
    FROM leads LEFT JOIN touch USING (visitor_id)
    WHERE status_id = 143
)
SELECT utm_source, utm_medium, closing_reason, count(*) AS lost_leads,
       count(*) / sum(count(*)) OVER (PARTITION BY utm_source, utm_medium) AS share
FROM lost GROUP BY utm_source, utm_medium, closing_reason
