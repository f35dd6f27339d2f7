-- Monthly sales, returns, active customers and invoices per branch group.
SELECT invoice_month, branch_group,
       CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales,
       CAST(abs(sum(revenue) FILTER (WHERE is_return)) AS DECIMAL(28,2)) AS returns,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT invoice_no) AS orders
FROM clean_sales
GROUP BY invoice_month, branch_group
ORDER BY invoice_month, sales DESC NULLS FIRST, branch_group
