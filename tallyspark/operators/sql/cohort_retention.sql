-- Monthly retention of first-purchase cohorts.
WITH m AS (SELECT DISTINCT customer_id, invoice_month FROM clean_sales WHERE NOT is_return),
f AS (SELECT customer_id, min(invoice_month) AS cohort_month FROM m GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
act AS (
    SELECT f.cohort_month, m.invoice_month AS activity_month, count(*) AS active
    FROM m JOIN f ON m.customer_id = f.customer_id
    GROUP BY f.cohort_month, m.invoice_month
)
SELECT a.cohort_month, a.activity_month,
       CAST((CAST(substr(a.activity_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.activity_month, 6, 2) AS INTEGER))
          - (CAST(substr(a.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.cohort_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.active AS BIGINT) AS active,
       CAST(((2000 * CAST(a.active AS HUGEINT) + s.cohort_size) // (2 * CAST(s.cohort_size AS HUGEINT))) / 10 AS DECIMAL(12,1)) AS retention_pct
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
ORDER BY a.cohort_month, a.activity_month
