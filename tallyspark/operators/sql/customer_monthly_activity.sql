-- Per account and month: sales, returns, orders and lines.
SELECT customer_id, invoice_month,
       CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales,
       CAST(abs(sum(revenue) FILTER (WHERE is_return)) AS DECIMAL(28,2)) AS returns,
       CAST(count(DISTINCT invoice_no) FILTER (WHERE NOT is_return) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines
FROM clean_sales
GROUP BY customer_id, invoice_month
ORDER BY customer_id, invoice_month
