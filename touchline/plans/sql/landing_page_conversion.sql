-- Visits, visitors and converting visitors per landing page path.
WITH p AS (
    SELECT regexp_extract(landing_page, '^[^?#]*', 0) AS page, visitor_id, visit_date FROM sessions
)
SELECT page, count(*) AS visits, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE visit_date IS NOT NULL AND EXISTS (
           SELECT 1 FROM leads AS l WHERE l.visitor_id = p.visitor_id AND l.created_at >= p.visit_date
       )) AS converting_visitors
FROM p GROUP BY page
