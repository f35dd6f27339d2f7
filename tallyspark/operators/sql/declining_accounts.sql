-- Accounts whose year-two sales fell below 70% of a year-one base above 1000.
WITH periods AS (
    {account_periods}
),
flagged AS (
    SELECT customer_id, branch_group, y1_revenue,
           coalesce(y2_revenue, 0) AS y2,
           y1_orders, coalesce(y2_orders, 0) AS y2_orders
    FROM periods
    WHERE y1_revenue > 1000 AND coalesce(y2_revenue, 0) < y1_revenue * 0.7
)
SELECT customer_id, branch_group,
       CAST(y1_revenue AS DECIMAL(28,2)) AS y1_revenue,
       CAST(y2 AS DECIMAL(28,2)) AS y2_revenue,
       CAST(y2 - y1_revenue AS DECIMAL(28,2)) AS change_value,
       CAST(sign(y2 - y1_revenue) * ((2000 * abs(CAST((y2 - y1_revenue) * 100 AS HUGEINT)) + CAST(y1_revenue * 100 AS HUGEINT))
            // (2 * CAST(y1_revenue * 100 AS HUGEINT))) / 10 AS DECIMAL(12,1)) AS change_pct,
       CAST(y1_orders AS BIGINT) AS y1_orders,
       CAST(y2_orders AS BIGINT) AS y2_orders
FROM flagged
ORDER BY change_value, customer_id
