-- Every raw row with its extract's sheet and export time.
SELECT l.invoice_no, l.stock_code, l.description, l.quantity, l.invoice_date, l.unit_price, l.customer_id,
       l.country, l.extract_id, e.sheet_name, e.exported_at
FROM ({raw_lines}) l LEFT JOIN extracts e ON l.extract_id = e.extract_id
