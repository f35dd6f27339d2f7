-- Per month, new and returning buying accounts.
WITH m AS (SELECT DISTINCT customer_id, invoice_month FROM clean_sales WHERE NOT is_return),
f AS (SELECT customer_id, min(invoice_month) AS first_month FROM m GROUP BY customer_id)
SELECT m.invoice_month,
       CAST(count(*) FILTER (WHERE m.invoice_month = f.first_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m.invoice_month > f.first_month) AS BIGINT) AS returning_customers,
       CAST(count(*) AS BIGINT) AS customers
FROM m JOIN f ON m.customer_id = f.customer_id
GROUP BY m.invoice_month
ORDER BY m.invoice_month
