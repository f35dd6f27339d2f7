-- Per extract: rows already delivered by an extract exported earlier.
WITH r AS (
    SELECT l.*, e.sheet_name, e.exported_at,
           min(e.exported_at) OVER (
               PARTITION BY l.invoice_no, l.stock_code, l.description, l.quantity, l.invoice_date,
                            l.unit_price, l.customer_id, l.country
           ) AS first_at
    FROM ({raw_lines}) l JOIN extracts e ON l.extract_id = e.extract_id
)
SELECT extract_id, sheet_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE exported_at > first_at) AS BIGINT) AS resent_rows,
       CAST(((2000 * CAST(count(*) FILTER (WHERE exported_at > first_at) AS HUGEINT) + count(*))
             // (2 * CAST(count(*) AS HUGEINT))) / 10 AS DECIMAL(5,1)) AS resent_pct
FROM r
GROUP BY extract_id, sheet_name
ORDER BY extract_id
