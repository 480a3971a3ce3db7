-- Leads per calendar day of creation.
SELECT count(lead_id) AS number_of_leads, CAST(created_at AS DATE) AS day1
FROM leads
GROUP BY 2
ORDER BY day1 ASC NULLS LAST
