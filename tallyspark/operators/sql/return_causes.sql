-- Products that accounts with high return rates returned, beside all other accounts.
WITH risky AS (
    SELECT DISTINCT customer_id FROM ({return_risk})
),
pairs AS (
    SELECT customer_id, stock_code, max(description) AS description, bool_or(is_return) AS returned_any,
           coalesce(sum(revenue) FILTER (WHERE is_return), 0) AS returned,
           coalesce(sum(revenue) FILTER (WHERE NOT is_return), 0) AS sold
    FROM clean_sales GROUP BY customer_id, stock_code
),
beside AS (
    SELECT p.*,
           (SELECT coalesce(sum(o.returned), 0) FROM pairs o
            WHERE o.stock_code IS NOT DISTINCT FROM p.stock_code AND o.customer_id <> p.customer_id) AS o_returned,
           (SELECT coalesce(sum(o.sold), 0) FROM pairs o
            WHERE o.stock_code IS NOT DISTINCT FROM p.stock_code AND o.customer_id <> p.customer_id) AS o_sold
    FROM pairs p JOIN risky r ON r.customer_id = p.customer_id
    WHERE p.returned_any
)
SELECT customer_id, stock_code, description,
       CAST(abs(returned) AS DECIMAL(28,2)) AS returns, CAST(sold AS DECIMAL(28,2)) AS sales,
       CAST(abs(o_returned) AS DECIMAL(28,2)) AS others_returns, CAST(o_sold AS DECIMAL(28,2)) AS others_sales,
       CASE WHEN o_sold <> 0 THEN abs(o_returned) > o_sold * 0.15 END AS product_fault
FROM beside
