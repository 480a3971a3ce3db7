-- Won leads credited to the earliest paid click at or before them, per UTM.
WITH cand AS (
    SELECT l.lead_id, l.amount, s.source, s.medium, s.campaign
    FROM leads AS l
    JOIN sessions AS s
      ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
     AND s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    WHERE l.status_id = 142
    QUALIFY row_number() OVER (
        PARTITION BY l.lead_id
        ORDER BY s.visit_date ASC, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
    ) = 1
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       count(*) AS won_leads, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
FROM cand GROUP BY 1, 2, 3
