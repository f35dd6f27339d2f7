-- The ten most frequent raw country values.
SELECT country, lines, CAST(row_number() OVER (ORDER BY lines DESC, country) AS INTEGER) AS rank
FROM (
    SELECT country, CAST(count(*) AS BIGINT) AS lines
    FROM invoice_lines
    WHERE country IS NOT NULL
    GROUP BY country
    ORDER BY lines DESC, country
    LIMIT 10
)
ORDER BY rank
