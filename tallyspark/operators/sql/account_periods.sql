-- Sales and orders of each account before the cutoff and from it on.
SELECT customer_id,
       max(branch_group) AS branch_group,
       CAST(sum(revenue) FILTER (WHERE early) AS DECIMAL(28,2)) AS y1_revenue,
       CAST(sum(revenue) FILTER (WHERE NOT early) AS DECIMAL(28,2)) AS y2_revenue,
       nullif(count(DISTINCT CASE WHEN early THEN (branch_group, invoice_no) END), 0) AS y1_orders,
       nullif(count(DISTINCT CASE WHEN NOT early THEN (branch_group, invoice_no) END), 0) AS y2_orders
FROM (SELECT *, invoice_date < TIMESTAMP '2010-12-01 00:00:00' AS early FROM clean_sales WHERE NOT is_return)
GROUP BY customer_id
