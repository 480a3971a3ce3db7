-- Distinct visit rows over all columns.
SELECT DISTINCT * FROM sessions
