-- Year-one return rates of declining against other established accounts.
WITH p AS ({account_periods}),
a AS (
    SELECT customer_id,
           CASE WHEN coalesce(y2_revenue, 0) < y1_revenue * 0.7 THEN 'declining' ELSE 'other' END AS cohort
    FROM p WHERE y1_revenue > 1000
),
c AS (
    SELECT a.cohort,
           count(DISTINCT s.customer_id) AS accounts,
           CAST(sum(s.revenue) FILTER (WHERE NOT s.is_return) AS DECIMAL(28,2)) AS y1_sales,
           CAST(coalesce(abs(sum(s.revenue) FILTER (WHERE s.is_return)), 0) AS DECIMAL(28,2)) AS y1_returns
    FROM clean_sales s JOIN a ON s.customer_id = a.customer_id
    WHERE s.invoice_date < TIMESTAMP '2010-12-01 00:00:00'
    GROUP BY a.cohort
)
SELECT cohort, CAST(accounts AS BIGINT) AS accounts, y1_sales, y1_returns,
       CASE WHEN y1_sales <> 0 THEN CAST(sign(y1_returns) * sign(y1_sales)
            * ((2000 * abs(CAST(y1_returns * 100 AS HUGEINT)) + abs(CAST(y1_sales * 100 AS HUGEINT)))
               // (2 * abs(CAST(y1_sales * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS return_rate_pct
FROM c
ORDER BY cohort
