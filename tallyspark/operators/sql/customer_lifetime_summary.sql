-- Per account lifetime figures.
SELECT customer_id,
       min(invoice_date) FILTER (WHERE NOT is_return) AS first_purchase,
       max(invoice_date) FILTER (WHERE NOT is_return) AS last_purchase,
       CAST(count(DISTINCT invoice_no) FILTER (WHERE NOT is_return) AS BIGINT) AS orders,
       CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS gross_sales,
       CAST(abs(sum(revenue) FILTER (WHERE is_return)) AS DECIMAL(28,2)) AS returns,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(count(DISTINCT invoice_month) FILTER (WHERE NOT is_return) AS BIGINT) AS active_months
FROM clean_sales
GROUP BY customer_id
ORDER BY customer_id
