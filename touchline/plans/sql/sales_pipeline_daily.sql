WITH changes AS (
  SELECT DISTINCT change_id, lead_id, op, changed_at, status_id, amount FROM lead_changes
), days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT min(changed_at)::DATE FROM changes), (SELECT max(changed_at)::DATE FROM changes), INTERVAL 1 DAY
  )) AS DATE) AS day
), states AS (
  SELECT lead_id, op, status_id, amount, changed_at::DATE AS day,
    row_number() OVER (PARTITION BY lead_id, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) AS place
  FROM changes
), stays AS (
  SELECT *, lead(day) OVER (PARTITION BY lead_id ORDER BY day) AS until FROM states WHERE place = 1
)
SELECT days.day, status_id, count(*) AS leads, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM days JOIN stays ON days.day >= stays.day AND (until IS NULL OR days.day < until)
WHERE op = 'upsert'
GROUP BY days.day, status_id
