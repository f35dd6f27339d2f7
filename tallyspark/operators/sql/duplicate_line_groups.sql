-- Groups of identical raw lines with copy counts and extracts.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT extract_id) AS BIGINT) AS extracts
FROM ({raw_lines})
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) >= 2
