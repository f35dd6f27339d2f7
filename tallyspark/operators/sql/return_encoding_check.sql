-- Raw line counts by cancellation prefix and negative quantity.
SELECT coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation,
       coalesce(quantity < 0, false) AS negative_quantity,
       CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines
GROUP BY ALL
ORDER BY is_cancellation, negative_quantity
