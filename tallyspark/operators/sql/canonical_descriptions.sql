-- Canonical (most frequent non-NULL) description per code among kept lines.
WITH kept AS ({kept_lines}),
votes AS (
    SELECT stock_code, description, count(*) AS n
    FROM kept
    WHERE stock_code IS NOT NULL AND description IS NOT NULL
    GROUP BY stock_code, description
),
best AS (
    SELECT stock_code, description, n
    FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM votes)
    WHERE rn = 1
),
totals AS (
    SELECT stock_code, count(*) AS total_lines FROM kept WHERE stock_code IS NOT NULL GROUP BY stock_code
)
SELECT t.stock_code, b.description, CAST(coalesce(b.n, 0) AS BIGINT) AS lines, CAST(t.total_lines AS BIGINT) AS total_lines
FROM totals t LEFT JOIN best b ON t.stock_code = b.stock_code
ORDER BY t.stock_code
