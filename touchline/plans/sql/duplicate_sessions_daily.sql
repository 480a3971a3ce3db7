-- Rows, distinct rows and repeats per visit day.
WITH c AS (
    SELECT visit_date, count(*) AS n
    FROM sessions
    GROUP BY visitor_id, visit_date, landing_page, source, medium, campaign, content
)
SELECT CAST(visit_date AS DATE) AS visit_day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM c GROUP BY 1
