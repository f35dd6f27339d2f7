-- Shared buyers of each pair of slow high-priced products.
WITH codes AS (SELECT DISTINCT stock_code FROM ({product_opportunity})),
b AS (
    SELECT DISTINCT s.stock_code, s.customer_id
    FROM clean_sales s JOIN codes c ON s.stock_code = c.stock_code
    WHERE NOT s.is_return
),
n AS (SELECT stock_code, count(*) AS buyers FROM b GROUP BY stock_code),
pairs AS (
    SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS shared
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.stock_code < y.stock_code
    GROUP BY x.stock_code, y.stock_code
)
SELECT p.code_a, p.code_b, CAST(na.buyers AS BIGINT) AS buyers_a, CAST(nb.buyers AS BIGINT) AS buyers_b,
       CAST(p.shared AS BIGINT) AS shared,
       CAST(p.shared AS DOUBLE) / (na.buyers + nb.buyers - p.shared) AS jaccard
FROM pairs p JOIN n na ON p.code_a = na.stock_code JOIN n nb ON p.code_b = nb.stock_code
ORDER BY p.code_a, p.code_b
