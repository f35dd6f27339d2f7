-- Lowest, highest and mean line price and line count per product and month.
SELECT stock_code, invoice_month,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_price,
       CAST(count(*) AS BIGINT) AS lines
FROM clean_sales
WHERE NOT is_return
GROUP BY stock_code, invoice_month
ORDER BY stock_code, invoice_month
