-- Row count and declared type of each raw column.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS rows,
       CAST(9 AS INTEGER) AS columns
FROM (VALUES
    (1, 'invoice_no', 'string'), (2, 'stock_code', 'string'), (3, 'description', 'string'),
    (4, 'quantity', 'bigint'), (5, 'invoice_date', 'timestamp_ntz'), (6, 'unit_price', 'double'),
    (7, 'customer_id', 'bigint'), (8, 'country', 'string'), (9, 'extract_id', 'bigint')
) AS t(position, column_name, data_type)
ORDER BY position
