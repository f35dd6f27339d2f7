-- Month-over-month change of gross sales per branch group.
WITH t AS ({monthly_trend}),
j AS (
    SELECT t.branch_group, t.invoice_month, t.sales, p.sales AS prev_sales
    FROM t LEFT JOIN t p
      ON p.branch_group = t.branch_group
     AND p.invoice_month = strftime(CAST(t.invoice_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT branch_group, invoice_month, sales, prev_sales,
       CASE WHEN prev_sales <> 0 THEN CAST(sign(sales - prev_sales) * sign(prev_sales)
            * ((2000 * abs(CAST((sales - prev_sales) * 100 AS HUGEINT)) + abs(CAST(prev_sales * 100 AS HUGEINT)))
               // (2 * abs(CAST(prev_sales * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS change_pct
FROM j
ORDER BY branch_group, invoice_month
