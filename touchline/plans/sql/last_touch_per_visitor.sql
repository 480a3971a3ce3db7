-- The one latest paid visit per visitor: NULL time first, then latest, ties to the smallest UTM.
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
QUALIFY row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
) = 1
