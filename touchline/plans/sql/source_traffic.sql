-- Per source: visit count and month, ISO week and day of month of its first visit.
SELECT source,
       CAST(month(min(visit_date)) AS INTEGER) AS month1,
       CAST(weekofyear(min(visit_date)) AS INTEGER) AS week1,
       CAST(dayofmonth(min(visit_date)) AS INTEGER) AS day1,
       count(visitor_id) AS visitor_number
FROM sessions
GROUP BY source
ORDER BY visitor_number DESC
