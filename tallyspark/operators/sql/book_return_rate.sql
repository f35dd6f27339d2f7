-- Returns as a share of gross sales over the whole clean table.
WITH t AS (
    SELECT CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales_value,
           CAST(abs(sum(revenue) FILTER (WHERE is_return)) AS DECIMAL(28,2)) AS returns_value
    FROM clean_sales
)
SELECT sales_value, returns_value,
       CASE WHEN sales_value <> 0 THEN
           CAST(sign(returns_value) * sign(sales_value)
                * ((2000 * abs(CAST(returns_value * 100 AS HUGEINT)) + abs(CAST(sales_value * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sales_value * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1))
       END AS return_rate_pct
FROM t
