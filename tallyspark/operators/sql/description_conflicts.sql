-- Codes with two or more distinct non-NULL descriptions before standardisation.
SELECT stock_code,
       CAST(count(DISTINCT description) AS BIGINT) AS descriptions,
       CAST(count(*) AS BIGINT) AS lines
FROM ({kept_lines})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
HAVING count(DISTINCT description) >= 2
ORDER BY stock_code
