-- The ten best-selling merchandise products per branch group.
SELECT branch_group, stock_code, sales, units, customers, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT branch_group, stock_code,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS sales,
           CAST(sum(quantity) AS BIGINT) AS units,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
           row_number() OVER (PARTITION BY branch_group ORDER BY sum(revenue) DESC, stock_code) AS rank
    FROM ({merchandise_sales})
    GROUP BY branch_group, stock_code
)
WHERE rank <= 10
ORDER BY branch_group, rank
