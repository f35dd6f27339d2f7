-- Null count and share per raw source column that has nulls.
WITH r AS ({raw_lines}),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE invoice_no IS NULL) AS invoice_no,
           count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
           count(*) FILTER (WHERE description IS NULL) AS description,
           count(*) FILTER (WHERE quantity IS NULL) AS quantity,
           count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
           count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
           count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE country IS NULL) AS country
    FROM r
),
u AS (
    SELECT n, 'invoice_no' AS column_name, invoice_no AS null_rows FROM c
    UNION ALL SELECT n, 'stock_code', stock_code FROM c
    UNION ALL SELECT n, 'description', description FROM c
    UNION ALL SELECT n, 'quantity', quantity FROM c
    UNION ALL SELECT n, 'invoice_date', invoice_date FROM c
    UNION ALL SELECT n, 'unit_price', unit_price FROM c
    UNION ALL SELECT n, 'customer_id', customer_id FROM c
    UNION ALL SELECT n, 'country', country FROM c
)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(((2000 * CAST(null_rows AS HUGEINT) + n) // (2 * CAST(n AS HUGEINT))) / 10 AS DECIMAL(5,1)) AS null_pct
FROM u
WHERE null_rows > 0
