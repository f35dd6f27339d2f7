-- The ten largest accounts by gross sales per branch group.
SELECT branch_group, customer_id, gross_sales, orders, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT branch_group, customer_id,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS gross_sales,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders,
           row_number() OVER (PARTITION BY branch_group ORDER BY sum(revenue) DESC, customer_id) AS rank
    FROM clean_sales WHERE NOT is_return
    GROUP BY branch_group, customer_id
)
WHERE rank <= 10
ORDER BY branch_group, rank
