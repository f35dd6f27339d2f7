-- One-row data-quality profile of the raw lines.
WITH r AS ({raw_lines}),
d AS (
    SELECT count(*) AS n FROM (
        SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM r
    )
),
p AS (
    SELECT CAST(count(*) AS BIGINT) AS total_rows,
           CAST(count(*) - (SELECT n FROM d) AS BIGINT) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity_rows,
           CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_quantity_rows,
           min(quantity) AS min_quantity, max(quantity) AS max_quantity,
           CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) AS negative_price_rows,
           CAST(count(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price_rows,
           min(unit_price) AS min_price, max(unit_price) AS max_price,
           CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancellation_lines,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS distinct_invoices,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
           CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS no_customer_rows,
           CAST(count(DISTINCT stock_code) AS BIGINT) AS distinct_stock_codes,
           CAST(count(DISTINCT description) AS BIGINT) AS distinct_descriptions,
           min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
    FROM r
)
SELECT total_rows, duplicate_rows,
       CASE WHEN total_rows > 0 THEN
           CAST(((2000 * CAST(duplicate_rows AS HUGEINT) + total_rows) // (2 * CAST(total_rows AS HUGEINT))) / 10 AS DECIMAL(5,1))
       END AS duplicate_pct,
       negative_quantity_rows, zero_quantity_rows, min_quantity, max_quantity,
       negative_price_rows, zero_price_rows, min_price, max_price, cancellation_lines,
       distinct_invoices, distinct_customers, no_customer_rows, distinct_stock_codes, distinct_descriptions,
       first_invoice_date, last_invoice_date
FROM p
