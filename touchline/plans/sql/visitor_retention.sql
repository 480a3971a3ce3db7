WITH v AS (
    SELECT visitor_id, source, visit_date, CAST(date_trunc('week', visit_date) AS DATE) AS week
    FROM sessions WHERE visit_date IS NOT NULL
), f AS (
    SELECT visitor_id, source, week AS cohort_week FROM v
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST) = 1
), sizes AS (
    SELECT source, cohort_week, count(*) AS members FROM f GROUP BY ALL
)
SELECT f.source, f.cohort_week, CAST(date_diff('day', f.cohort_week, v.week) // 7 AS INTEGER) AS weeks_after,
       count(DISTINCT v.visitor_id) AS visitors, count(DISTINCT v.visitor_id) / any_value(s.members) AS share
FROM v JOIN f USING (visitor_id)
JOIN sizes AS s ON s.source IS NOT DISTINCT FROM f.source AND s.cohort_week = f.cohort_week
GROUP BY 1, 2, 3
