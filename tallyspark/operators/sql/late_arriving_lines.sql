-- Lines dated before the period of the extract that delivered them.
SELECT l.extract_id, strftime(l.invoice_date, '%Y-%m') AS invoice_month,
       CAST(count(*) AS BIGINT) AS late_rows,
       CAST((year(e.period_start) * 12 + month(e.period_start)) - (year(l.invoice_date) * 12 + month(l.invoice_date)) AS INTEGER) AS months_late
FROM invoice_lines l JOIN extracts e ON l.extract_id = e.extract_id
WHERE l.invoice_date < e.period_start
GROUP BY l.extract_id, invoice_month, months_late
ORDER BY l.extract_id, invoice_month
