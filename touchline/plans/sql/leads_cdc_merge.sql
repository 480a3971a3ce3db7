-- Snapshot with the change feed applied: latest change per lead decides.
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
