-- Price, volume, new and dropped products behind each branch group's change in sales.
WITH years AS (
    SELECT branch_group, stock_code,
           coalesce(sum(quantity) FILTER (invoice_date < TIMESTAMP '2010-12-01'), 0) AS u1,
           coalesce(sum(quantity) FILTER (invoice_date >= TIMESTAMP '2010-12-01'), 0) AS u2,
           coalesce(sum(revenue) FILTER (invoice_date < TIMESTAMP '2010-12-01'), 0) AS r1,
           coalesce(sum(revenue) FILTER (invoice_date >= TIMESTAMP '2010-12-01'), 0) AS r2
    FROM clean_sales WHERE NOT is_return GROUP BY branch_group, stock_code
),
parts AS (
    SELECT *, u1 > 0 AND u2 > 0 AS compared,
           CASE WHEN u1 > 0 AND u2 > 0 THEN CAST(r1 AS DOUBLE) / u1 * u2 END AS old_price_sales
    FROM years
)
SELECT branch_group, CAST(sum(r1) AS DECIMAL(28,2)) AS y1_sales, CAST(sum(r2) AS DECIMAL(28,2)) AS y2_sales,
       CAST(round(coalesce(sum(r2 - old_price_sales) FILTER (compared), 0), 2) AS DECIMAL(28,2)) AS price_effect,
       CAST(round(coalesce(sum(old_price_sales - r1) FILTER (compared), 0), 2) AS DECIMAL(28,2)) AS volume_effect,
       CAST(coalesce(sum(r2) FILTER (NOT compared), 0) AS DECIMAL(28,2)) AS new_products,
       CAST(-coalesce(sum(r1) FILTER (NOT compared), 0) AS DECIMAL(28,2)) AS dropped_products
FROM parts GROUP BY branch_group
