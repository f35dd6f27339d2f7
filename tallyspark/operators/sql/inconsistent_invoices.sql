-- Invoices whose lines disagree on customer, time or country (NULL counts as a value).
WITH l AS (
    SELECT trim(invoice_no, {WS}) AS invoice_no, customer_id, invoice_date, trim(country, {WS}) AS country
    FROM invoice_lines
),
p AS (
    SELECT invoice_no,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
           count(DISTINCT invoice_date) + max(CASE WHEN invoice_date IS NULL THEN 1 ELSE 0 END) AS timestamps,
           count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries,
           count(*) AS lines
    FROM l
    WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no
)
SELECT invoice_no, CAST(customers AS BIGINT) AS customers, CAST(timestamps AS BIGINT) AS timestamps,
       CAST(countries AS BIGINT) AS countries, CAST(lines AS BIGINT) AS lines
FROM p
WHERE customers > 1 OR timestamps > 1 OR countries > 1
ORDER BY invoice_no
