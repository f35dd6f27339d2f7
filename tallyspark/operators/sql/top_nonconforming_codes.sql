-- The twenty most frequent raw codes not starting with five ASCII digits.
SELECT stock_code, lines, CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank
FROM (
    SELECT stock_code, CAST(count(*) AS BIGINT) AS lines
    FROM invoice_lines
    WHERE stock_code IS NOT NULL AND NOT regexp_matches(stock_code, '^[0-9]{5}')
    GROUP BY stock_code
    ORDER BY lines DESC, stock_code
    LIMIT 20
)
ORDER BY rank
