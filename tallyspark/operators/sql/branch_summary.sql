-- Customers, invoices, sales and returns per branch group.
SELECT branch_group,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders,
       CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales,
       CAST(abs(sum(revenue) FILTER (WHERE is_return)) AS DECIMAL(28,2)) AS returns
FROM clean_sales
GROUP BY branch_group
ORDER BY sales DESC NULLS FIRST, branch_group
