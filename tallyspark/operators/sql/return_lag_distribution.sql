-- Matched returns by days since their sale, per branch group.
WITH lags AS (
    SELECT r.branch_group, r.revenue,
           (SELECT max(CAST(s.invoice_date AS DATE)) FROM clean_sales s
            WHERE NOT s.is_return AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
              AND s.invoice_date <= r.invoice_date) AS sold_on,
           CAST(r.invoice_date AS DATE) AS returned_on
    FROM clean_sales r WHERE r.is_return
),
counted AS (
    SELECT branch_group, CAST(returned_on - sold_on AS INTEGER) AS lag_days, count(*) AS n, abs(sum(revenue)) AS v
    FROM lags WHERE sold_on IS NOT NULL GROUP BY ALL
)
SELECT branch_group, lag_days, n AS return_lines, CAST(v AS DECIMAL(28,2)) AS returned_value,
       CAST(round(CAST(sum(n) OVER (PARTITION BY branch_group ORDER BY lag_days) * 100 AS DOUBLE)
            / sum(n) OVER (PARTITION BY branch_group), 1) AS DECIMAL(12,1)) AS cumulative_pct
FROM counted
