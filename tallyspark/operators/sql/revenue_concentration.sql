-- Accounts ranked by gross sales with their cumulative share.
WITH c AS (
    SELECT customer_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS gross_sales
    FROM clean_sales WHERE NOT is_return GROUP BY customer_id
),
r AS (
    SELECT customer_id, gross_sales,
           row_number() OVER (ORDER BY gross_sales DESC, customer_id) AS rank,
           sum(gross_sales) OVER (ORDER BY gross_sales DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(gross_sales) OVER () AS total
    FROM c
)
SELECT customer_id, gross_sales, CAST(rank AS BIGINT) AS rank,
       CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS cumulative_share_pct
FROM r
ORDER BY rank
