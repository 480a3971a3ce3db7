WITH ids AS (SELECT visitor_id FROM sessions UNION SELECT visitor_id FROM leads),
paid AS (SELECT * FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')),
v AS (
    SELECT visitor_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit, count(*) AS visits
    FROM sessions GROUP BY 1
), p AS (SELECT visitor_id, count(*) AS paid_visits FROM paid GROUP BY 1),
f AS (
    SELECT * FROM sessions WHERE visit_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) = 1
), c AS (
    SELECT visitor_id, count(*) AS leads, count(*) FILTER (status_id = 142) AS purchases,
           sum(amount) FILTER (status_id = 142) AS revenue
    FROM leads GROUP BY 1
)
SELECT visitor_id, first_visit, last_visit, coalesce(visits, 0) AS visits, coalesce(paid_visits, 0) AS paid_visits,
       f.source AS first_source, f.medium AS first_medium, f.campaign AS first_campaign,
       t.utm_source AS paid_source, t.utm_medium AS paid_medium, t.utm_campaign AS paid_campaign,
       coalesce(leads, 0) AS leads, coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM ids LEFT JOIN v USING (visitor_id) LEFT JOIN p USING (visitor_id) LEFT JOIN f USING (visitor_id)
LEFT JOIN (
    -- The one latest paid visit per visitor: NULL time first, then latest, ties to the smallest UTM.
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
    ) = 1
) AS t USING (visitor_id) LEFT JOIN c USING (visitor_id)
