-- Null, untrimmed and non-lower-case UTM values, null visit times and repeated rows.
WITH s AS (SELECT * FROM sessions), r AS (
    SELECT 'source' AS "column", 'null' AS issue, count(*) FILTER (WHERE source IS NULL) AS rows FROM s
    UNION ALL SELECT 'source', 'untrimmed', count(*) FILTER (WHERE regexp_matches(source, '^\s|\s$')) FROM s
    UNION ALL SELECT 'source', 'not_lower', count(*) FILTER (WHERE source <> lower(source)) FROM s
    UNION ALL SELECT 'medium', 'null', count(*) FILTER (WHERE medium IS NULL) FROM s
    UNION ALL SELECT 'medium', 'untrimmed', count(*) FILTER (WHERE regexp_matches(medium, '^\s|\s$')) FROM s
    UNION ALL SELECT 'medium', 'not_lower', count(*) FILTER (WHERE medium <> lower(medium)) FROM s
    UNION ALL SELECT 'campaign', 'null', count(*) FILTER (WHERE campaign IS NULL) FROM s
    UNION ALL SELECT 'campaign', 'untrimmed', count(*) FILTER (WHERE regexp_matches(campaign, '^\s|\s$')) FROM s
    UNION ALL SELECT 'campaign', 'not_lower', count(*) FILTER (WHERE campaign <> lower(campaign)) FROM s
    UNION ALL SELECT 'content', 'null', count(*) FILTER (WHERE content IS NULL) FROM s
    UNION ALL SELECT 'content', 'untrimmed', count(*) FILTER (WHERE regexp_matches(content, '^\s|\s$')) FROM s
    UNION ALL SELECT 'content', 'not_lower', count(*) FILTER (WHERE content <> lower(content)) FROM s
    UNION ALL SELECT 'visit_date', 'null', count(*) FILTER (WHERE visit_date IS NULL) FROM s
    UNION ALL SELECT '*', 'repeated', (SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s))
)
SELECT "column", issue, CAST(rows AS BIGINT) AS rows FROM r
