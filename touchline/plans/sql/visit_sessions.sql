WITH hits AS (
  SELECT DISTINCT * FROM sessions WHERE visit_date IS NOT NULL
), gaps AS (
  SELECT *, visit_date - lag(visit_date) OVER w AS idle
  FROM hits
  WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_date)
), numbered AS (
  SELECT *, sum(CASE WHEN idle < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY visitor_id ORDER BY visit_date RANGE UNBOUNDED PRECEDING) AS visit
  FROM gaps
), ranked AS (
  SELECT *,
    max(visit_date) OVER (PARTITION BY visitor_id, visit) AS ended_at,
    count(*) OVER (PARTITION BY visitor_id, visit) AS hits,
    row_number() OVER (
      PARTITION BY visitor_id, visit
      ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST, landing_page NULLS LAST
    ) AS place
  FROM numbered
)
SELECT visitor_id, visit_date AS started_at, ended_at, hits, source, medium, campaign, landing_page
FROM ranked
WHERE place = 1
