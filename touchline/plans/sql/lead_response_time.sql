-- Hours from creation to the first status change, per tidied closing reason and per source.
WITH merged AS (
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM lead_changes ORDER BY change_id
), decided AS (
    SELECT * FROM c
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format
FROM leads WHERE lead_id NOT IN (SELECT lead_id FROM decided)
UNION ALL
SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format
FROM decided WHERE op = 'upsert'
), touch AS (
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
QUALIFY row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
) = 1
), first_change AS (
    SELECT lead_id, min(changed_at) AS first_change FROM lead_changes
    WHERE op = 'upsert' AND status_id IS NOT NULL GROUP BY lead_id
), timed AS (
    SELECT nullif(nfc_normalize(lower(regexp_replace(closing_reason, '^\s+|\s+$', '', 'g'))), '') AS reason,
           CASE WHEN visit_date <= created_at THEN utm_source END AS source,
           (epoch_us(first_change) - epoch_us(created_at)) / 3.6e9 AS hours
    FROM merged LEFT JOIN touch USING (visitor_id) LEFT JOIN first_change USING (lead_id)
), parts AS (
    SELECT 'closing_reason' AS breakdown, reason AS value, hours FROM timed
    UNION ALL SELECT 'utm_source', source, hours FROM timed
)
SELECT breakdown, value, count(*) AS leads, count(hours) AS answered,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM parts GROUP BY ALL
