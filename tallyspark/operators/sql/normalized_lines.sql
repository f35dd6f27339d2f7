-- Raw lines with edges stripped of Unicode white space, code and description
-- upper-cased and NaN prices as NULL.  {WS} stands for the white-space set.
SELECT
    trim(invoice_no, {WS}) AS invoice_no,
    upper(trim(stock_code, {WS})) AS stock_code,
    upper(trim(description, {WS})) AS description,
    quantity,
    invoice_date,
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    customer_id,
    trim(country, {WS}) AS country
FROM invoice_lines
