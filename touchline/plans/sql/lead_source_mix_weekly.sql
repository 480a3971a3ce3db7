-- Leads per ISO week by the source of each lead's latest paid click at or before it; 'unpaid' without one.
WITH cand AS (
    SELECT l.lead_id, s.visit_date, s.source
    FROM leads AS l
    JOIN sessions AS s
      ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
     AND s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY l.lead_id
        ORDER BY s.visit_date DESC, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
    ) = 1
), labelled AS (
    SELECT CAST(date_trunc('week', CAST(l.created_at AS DATE)) AS DATE) AS week_start,
           CASE WHEN c.visit_date IS NULL THEN 'unpaid' ELSE coalesce(c.source, '(none)') END AS source
    FROM leads AS l LEFT JOIN cand AS c ON c.lead_id = l.lead_id
    WHERE l.created_at IS NOT NULL
), counts AS (
    SELECT week_start, source, count(*) AS leads
    FROM labelled
    GROUP BY ALL
)
SELECT week_start, source, leads,
       ((2000 * leads + sum(leads) OVER (PARTITION BY week_start))
        // (2 * sum(leads) OVER (PARTITION BY week_start))) / 10.0 AS share_percent
FROM counts
