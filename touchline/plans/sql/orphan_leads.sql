-- Leads whose visitor is absent from the visit log; flag case-only matches.
SELECT lead_id, visitor_id, created_at, status_id,
       EXISTS (SELECT 1 FROM sessions AS s WHERE lower(s.visitor_id) = lower(l.visitor_id)) AS case_variant
FROM leads AS l
WHERE NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.visitor_id = l.visitor_id)
