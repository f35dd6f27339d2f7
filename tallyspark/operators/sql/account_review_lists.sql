-- The twenty worst declining accounts of each pattern with what explains their loss.
WITH patterns AS ({decline_pattern}),
rates AS ({declining_accounts}),
drivers AS ({decline_drivers}),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY change_value, customer_id) AS loss_rank
    FROM patterns
),
habits AS (
    SELECT customer_id, CAST(max(invoice_date) FILTER (NOT is_return) AS DATE) AS last_purchase,
           CAST(coalesce(abs(sum(revenue) FILTER (is_return)), 0) * 100 AS HUGEINT) AS returned,
           CAST(sum(revenue) FILTER (NOT is_return) * 100 AS HUGEINT) AS sold
    FROM clean_sales GROUP BY customer_id
),
lost AS (
    SELECT customer_id, list((stock_code, description, change_value, outcome) ORDER BY change_value, stock_code)[:5] AS products
    FROM drivers WHERE change_value < 0 GROUP BY customer_id
)
SELECT pattern, loss_rank, customer_id, l.branch_group, l.change_value, r.change_pct, last_purchase,
       CASE WHEN sold <> 0 THEN CAST((2000 * returned + sold) // (2 * sold) / 10 AS DECIMAL(12,1)) END AS return_rate_pct,
       coalesce(products, []) AS lost_products
FROM listed l JOIN rates r USING (customer_id) JOIN habits USING (customer_id) LEFT JOIN lost USING (customer_id)
WHERE loss_rank <= 20
