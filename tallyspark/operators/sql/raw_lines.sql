-- Raw lines as delivered, NaN prices as NULL.
SELECT invoice_no, stock_code, description, quantity, invoice_date,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       customer_id, country, extract_id
FROM invoice_lines
