-- Descriptions rewritten by standardisation, by old and new text.
WITH kept AS ({kept_lines}),
canon AS ({canonical_descriptions})
SELECT k.stock_code, k.description AS old_description, c.description AS new_description,
       CAST(count(*) AS BIGINT) AS lines
FROM kept k JOIN canon c ON k.stock_code = c.stock_code
WHERE k.description IS DISTINCT FROM c.description
GROUP BY k.stock_code, k.description, c.description
ORDER BY k.stock_code, old_description
