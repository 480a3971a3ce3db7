WITH RECURSIVE changes AS (
  SELECT DISTINCT * FROM lead_changes
), ranked AS (
  SELECT *, CASE WHEN op <> 'delete' THEN status_id END AS status,
    row_number() OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS place,
    row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) AS from_last
  FROM changes
), latest AS (
  SELECT * FROM ranked WHERE from_last = 1 AND op = 'upsert'
), stays AS (
  -- The last stay begins after the last change with another status.
  SELECT l.lead_id, l.visitor_id, l.created_at, l.status, min(r.changed_at) AS since
  FROM latest l JOIN ranked r ON r.lead_id = l.lead_id AND r.place > coalesce(
    (SELECT max(o.place) FROM ranked o WHERE o.lead_id = l.lead_id AND o.status IS DISTINCT FROM l.status), 0)
  GROUP BY ALL
), touches AS (
  SELECT visitor_id, source, medium, campaign, min(visit_date) AS visit_date FROM sessions GROUP BY ALL
), pairs AS (
  SELECT status IN (142, 143) AS closed, status, greatest(0, date_diff('day', visit_date::DATE,
    CASE WHEN status IN (142, 143) THEN since ELSE (SELECT max(changed_at) FROM changes) END::DATE)) AS days
  FROM stays JOIN touches USING (visitor_id) WHERE visit_date < created_at
), steps AS (
  SELECT days, count(*) FILTER (status = 142) AS won, count(*) FILTER (status = 143) AS lost,
    row_number() OVER (ORDER BY days) AS step
  FROM pairs WHERE closed GROUP BY days
), counted AS (
  SELECT *, (SELECT count(*) FROM pairs p WHERE p.days >= steps.days) AS at_risk FROM steps
), shares AS (
  SELECT 0::BIGINT AS step, 0::BIGINT AS days, 0::BIGINT AS at_risk, 0::BIGINT AS won, 0::BIGINT AS lost,
    0::DOUBLE AS won_share, 0::DOUBLE AS lost_share, 1::DOUBLE AS open_share
  UNION ALL
  SELECT c.step, c.days, c.at_risk, c.won, c.lost,
    s.won_share + s.open_share * c.won / c.at_risk, s.lost_share + s.open_share * c.lost / c.at_risk,
    s.open_share * (1 - (c.won + c.lost) / c.at_risk)
  FROM shares s JOIN counted c ON c.step = s.step + 1
)
SELECT CAST(days AS INTEGER) AS days, at_risk, won, lost, won_share, lost_share, open_share FROM shares WHERE step > 0
