-- Every visit row unchanged, with its calendar day.
SELECT *, CAST(visit_date AS DATE) AS visit_day FROM sessions WHERE visitor_id IS NOT NULL
