-- One header row per clean invoice.
SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date,
       bool_or(is_return) AS is_return, max(branch_group) AS branch_group,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS value, CAST(count(DISTINCT stock_code) AS BIGINT) AS products
FROM clean_sales
GROUP BY invoice_no
ORDER BY invoice_no
