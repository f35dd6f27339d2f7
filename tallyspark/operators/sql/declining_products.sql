-- Merchandise products whose year-two sales fell below 70% of a year-one base above 500.
WITH p AS (
    SELECT stock_code,
           CAST(coalesce(sum(quantity) FILTER (WHERE invoice_date < TIMESTAMP '2010-12-01 00:00:00'), 0) AS BIGINT) AS y1_units,
           CAST(coalesce(sum(quantity) FILTER (WHERE invoice_date >= TIMESTAMP '2010-12-01 00:00:00'), 0) AS BIGINT) AS y2_units,
           CAST(coalesce(sum(revenue) FILTER (WHERE invoice_date < TIMESTAMP '2010-12-01 00:00:00'), 0) AS DECIMAL(28,2)) AS y1_revenue,
           CAST(coalesce(sum(revenue) FILTER (WHERE invoice_date >= TIMESTAMP '2010-12-01 00:00:00'), 0) AS DECIMAL(28,2)) AS y2_revenue
    FROM ({merchandise_sales})
    GROUP BY stock_code
)
SELECT stock_code, y1_units, y2_units, y1_revenue, y2_revenue,
       CAST(sign(y2_revenue - y1_revenue)
            * ((2000 * abs(CAST((y2_revenue - y1_revenue) * 100 AS HUGEINT)) + CAST(y1_revenue * 100 AS HUGEINT))
               // (2 * CAST(y1_revenue * 100 AS HUGEINT))) / 10 AS DECIMAL(12,1)) AS change_pct
FROM p
WHERE y1_revenue > 500 AND y2_revenue < y1_revenue * 0.7
ORDER BY change_pct, stock_code
