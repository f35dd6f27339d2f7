-- Year-one against year-two sales and buying accounts per branch group.
WITH g AS (
    SELECT branch_group,
           CAST(sum(revenue) FILTER (WHERE invoice_date < TIMESTAMP '2010-12-01 00:00:00') AS DECIMAL(28,2)) AS y1_sales,
           CAST(sum(revenue) FILTER (WHERE invoice_date >= TIMESTAMP '2010-12-01 00:00:00') AS DECIMAL(28,2)) AS y2_sales,
           CAST(count(DISTINCT customer_id) FILTER (WHERE invoice_date < TIMESTAMP '2010-12-01 00:00:00') AS BIGINT) AS y1_customers,
           CAST(count(DISTINCT customer_id) FILTER (WHERE invoice_date >= TIMESTAMP '2010-12-01 00:00:00') AS BIGINT) AS y2_customers
    FROM clean_sales WHERE NOT is_return GROUP BY branch_group
)
SELECT branch_group, y1_sales, y2_sales, y1_customers, y2_customers,
       CASE WHEN y1_sales <> 0 THEN CAST(sign(coalesce(y2_sales, 0) - y1_sales) * sign(y1_sales)
            * ((2000 * abs(CAST((coalesce(y2_sales, 0) - y1_sales) * 100 AS HUGEINT)) + abs(CAST(y1_sales * 100 AS HUGEINT)))
               // (2 * abs(CAST(y1_sales * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS change_pct
FROM g
ORDER BY branch_group
