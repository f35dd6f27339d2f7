-- Distinct purchase days per account with the mean and longest gap.
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM clean_sales WHERE NOT is_return),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g
GROUP BY customer_id
HAVING count(*) >= 2
ORDER BY customer_id
