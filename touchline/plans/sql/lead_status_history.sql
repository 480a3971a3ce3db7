-- One row per change with its validity interval.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM lead_changes ORDER BY change_id)
SELECT lead_id, change_id, op, status_id, amount, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       (lead(change_id) OVER w IS NULL AND op = 'upsert') AS is_current
FROM c
WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
