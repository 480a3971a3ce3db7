-- Won leads and revenue of each visitor shared equally by the paid channels it used.
WITH used AS (
    SELECT DISTINCT visitor_id, concat_ws('/', coalesce(source, '(none)'), coalesce(medium, '(none)')) AS channel
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visit_date IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY visitor_id) AS set_size FROM used
), won AS (
    SELECT visitor_id, count(*) AS won, coalesce(sum(amount), 0) AS revenue
    FROM leads WHERE status_id = 142 GROUP BY 1
), c AS (
    SELECT channel, sum(won / set_size) AS credited_leads, sum(revenue / set_size) AS credited_revenue
    FROM sized JOIN won USING (visitor_id) GROUP BY 1
)
SELECT channel, credited_leads, credited_revenue, credited_leads / sum(credited_leads) OVER () AS share FROM c
