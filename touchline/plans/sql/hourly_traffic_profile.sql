-- Visits per source and hour of day with the hour's share of the source.
SELECT source, CAST(hour(visit_date) AS INTEGER) AS hour, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM sessions WHERE visit_date IS NOT NULL
GROUP BY 1, 2
