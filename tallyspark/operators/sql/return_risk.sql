-- Accounts per branch group with sales above 5000, five orders and returns above 15%.
WITH pairs AS (
    SELECT customer_id, branch_group,
           count(DISTINCT invoice_no) FILTER (WHERE NOT is_return) AS orders,
           sum(revenue) FILTER (WHERE NOT is_return) AS gross_sales,
           abs(sum(revenue) FILTER (WHERE is_return)) AS returns
    FROM clean_sales
    GROUP BY customer_id, branch_group
)
SELECT customer_id, branch_group, orders,
       CAST(gross_sales AS DECIMAL(28,2)) AS gross_sales,
       CAST(returns AS DECIMAL(28,2)) AS returns,
       CAST(((2000 * CAST(returns * 100 AS HUGEINT) + CAST(gross_sales * 100 AS HUGEINT))
            // (2 * CAST(gross_sales * 100 AS HUGEINT))) / 10 AS DECIMAL(12,1)) AS return_rate_pct
FROM pairs
WHERE gross_sales > 5000 AND orders >= 5 AND returns > gross_sales * 0.15
ORDER BY return_rate_pct DESC, customer_id, branch_group
