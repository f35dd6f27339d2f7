-- Recency, frequency and monetary value as of the day after the last sale.
WITH s AS (SELECT * FROM clean_sales WHERE NOT is_return),
a AS (SELECT CAST(max(invoice_date) AS DATE) + 1 AS as_of FROM s)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), (SELECT as_of FROM a)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS monetary
FROM s
GROUP BY customer_id
ORDER BY customer_id
