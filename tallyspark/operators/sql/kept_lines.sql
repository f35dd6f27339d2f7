-- Distinct normalised lines that pass the account, non-product and price rules.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM ({tagged_lines})
WHERE rule IS NULL
