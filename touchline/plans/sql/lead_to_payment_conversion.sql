-- 100 x leads with a non-zero amount / leads per creation day, one decimal.
WITH d AS (
    SELECT CAST(created_at AS DATE) AS day1,
           count(lead_id) AS n,
           count(lead_id) FILTER (WHERE amount <> 0) AS paid
    FROM leads
    GROUP BY 1
)
SELECT day1, CAST((2000 * paid + n) // nullif(2 * n, 0) AS DOUBLE) / 10 AS lead_to_payment_conversion
FROM d
ORDER BY day1 ASC NULLS LAST
