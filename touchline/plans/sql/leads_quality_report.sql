-- Odd amounts, case variants of visitor ids and untidy closing reasons in the leads.
WITH l AS (SELECT * FROM leads), r AS (
    SELECT 'visitor_id' AS "column", 'not_lower' AS issue, count(*) FILTER (WHERE visitor_id <> lower(visitor_id)) AS rows FROM l
    UNION ALL SELECT 'amount', 'null', count(*) FILTER (WHERE amount IS NULL) FROM l
    UNION ALL SELECT 'amount', 'negative', count(*) FILTER (WHERE amount < 0) FROM l
    UNION ALL SELECT 'amount', 'nonzero_not_won', count(*) FILTER (WHERE amount <> 0 AND status_id IS DISTINCT FROM 142) FROM l
    UNION ALL SELECT 'amount', 'won_without_amount', count(*) FILTER (WHERE status_id = 142 AND coalesce(amount, 0) = 0) FROM l
    UNION ALL SELECT 'closing_reason', 'null', count(*) FILTER (WHERE closing_reason IS NULL) FROM l
    UNION ALL SELECT 'closing_reason', 'empty', count(*) FILTER (WHERE length(closing_reason) = 0) FROM l
    UNION ALL SELECT 'closing_reason', 'untrimmed', count(*) FILTER (WHERE length(closing_reason) > 0 AND regexp_matches(closing_reason, '^\s|\s$')) FROM l
    UNION ALL SELECT 'closing_reason', 'not_nfc', count(*) FILTER (WHERE closing_reason <> nfc_normalize(closing_reason)) FROM l
    UNION ALL SELECT 'lead_id', 'repeated', count(*) - count(DISTINCT lead_id) FROM l
)
SELECT "column", issue, CAST(rows AS BIGINT) AS rows FROM r
