-- Per product: units and value sold and returned, return rate and returning accounts.
WITH p AS (
    SELECT stock_code,
           count(*) FILTER (WHERE NOT is_return) AS sale_lines,
           CAST(sum(quantity) FILTER (WHERE NOT is_return) AS BIGINT) AS sold_units,
           CAST(coalesce(-sum(quantity) FILTER (WHERE is_return), 0) AS BIGINT) AS returned_units,
           CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales,
           CAST(coalesce(abs(sum(revenue) FILTER (WHERE is_return)), 0) AS DECIMAL(28,2)) AS returns,
           CAST(count(DISTINCT customer_id) FILTER (WHERE is_return) AS BIGINT) AS returning_customers
    FROM clean_sales GROUP BY stock_code
)
SELECT stock_code, sold_units, returned_units, sales, returns,
       CASE WHEN sales <> 0 THEN CAST(sign(returns) * sign(sales)
            * ((2000 * abs(CAST(returns * 100 AS HUGEINT)) + abs(CAST(sales * 100 AS HUGEINT)))
               // (2 * abs(CAST(sales * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS return_rate_pct,
       returning_customers
FROM p
WHERE sale_lines > 0
ORDER BY stock_code
