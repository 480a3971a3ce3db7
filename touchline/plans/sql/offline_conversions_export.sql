-- Won leads with the id of the latest ad click at or before them.
WITH pages AS (
    SELECT visitor_id, visit_date,
           list_filter(string_split(regexp_extract(landing_page, '^[^?#]*\?([^#]*)', 1), '&'),
                       lambda p: starts_with(p, 'yclid='))[1][7:] AS click_id
    FROM sessions
)
SELECT lead_id, click_id, created_at AS converted_at, amount
FROM leads JOIN pages USING (visitor_id)
WHERE status_id = 142 AND click_id <> '' AND visit_date <= created_at
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY visit_date DESC, click_id) = 1
