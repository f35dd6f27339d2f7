-- Every removed raw row occurrence with the first rule that removed it.
WITH t AS ({tagged_lines})
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       'duplicate' AS rule
FROM t, range(t.copies - 1)
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, rule
FROM t
WHERE rule IS NOT NULL
