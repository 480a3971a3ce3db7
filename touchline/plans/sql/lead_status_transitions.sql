-- Moves between statuses; consecutive changes with the same status are one stay.
WITH changes AS (
    SELECT DISTINCT ON (change_id) lead_id, change_id, changed_at,
           CASE WHEN op <> 'delete' THEN status_id END AS status
    FROM lead_changes ORDER BY change_id
), stays AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
), moves AS (
    SELECT lead_id, status AS from_status, lead(status) OVER w AS to_status,
           (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 3.6e9 AS hours
    FROM stays WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT lead_id) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, median(hours) AS median_hours
FROM moves WHERE hours IS NOT NULL GROUP BY from_status, to_status
