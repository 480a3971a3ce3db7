-- Every visit row exactly once per occurrence, with its calendar day.
SELECT *, CAST(visit_date AS DATE) AS visit_day FROM sessions
