-- Each day's visits split into first-day visitors and returning visitors.
WITH v AS (
    SELECT visitor_id, CAST(visit_date AS DATE) AS d,
           min(CAST(visit_date AS DATE)) OVER (PARTITION BY visitor_id) AS first_day
    FROM sessions WHERE visit_date IS NOT NULL
)
SELECT d AS visit_day,
       count(*) FILTER (WHERE d = first_day) AS new_visits,
       count(*) FILTER (WHERE d <> first_day) AS returning_visits,
       count(DISTINCT visitor_id) FILTER (WHERE d = first_day) AS new_visitors
FROM v GROUP BY d
