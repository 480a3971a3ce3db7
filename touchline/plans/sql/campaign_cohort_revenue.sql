-- Won revenue by ISO week of the last paid click and whole weeks until the lead.
WITH touch AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
), pairs AS (
    SELECT t.utm_source, t.utm_medium, CAST(date_trunc('week', CAST(t.visit_date AS DATE)) AS DATE) AS cohort_week,
           CAST(date_trunc('week', CAST(l.created_at AS DATE)) AS DATE) AS lead_week, l.amount
    FROM touch AS t JOIN leads AS l ON l.visitor_id = t.visitor_id
    WHERE t.visit_date <= l.created_at AND l.status_id = 142
), g AS (
    SELECT utm_source, utm_medium, cohort_week, CAST((lead_week - cohort_week) // 7 AS INTEGER) AS weeks_after,
           count(*) AS won_leads, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
    FROM pairs GROUP BY ALL
)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY utm_source, utm_medium, cohort_week ORDER BY weeks_after) AS BIGINT) AS cumulative_revenue
FROM g
