-- Every lead with a present, unique lead_id, with its creation day.
SELECT *, CAST(created_at AS DATE) AS created_day FROM leads
WHERE lead_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY lead_id) = 1
