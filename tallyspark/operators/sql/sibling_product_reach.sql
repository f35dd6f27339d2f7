-- Pairs of products whose descriptions differ in one word that is not the last.
WITH merchandise AS ({merchandise_sales}),
products AS (
    SELECT stock_code, list_filter(regexp_split_to_array(max(description), '\s+'), lambda x: x <> '') AS words,
           list(DISTINCT customer_id) AS buyers
    FROM merchandise WHERE description IS NOT NULL GROUP BY stock_code
),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, a.words AS words_a, b.words AS words_b, a.buyers AS own_a, b.buyers AS own_b,
           list_filter(range(1, len(a.words) + 1), lambda n: a.words[n] <> b.words[n]) AS places
    FROM products a JOIN products b ON a.stock_code < b.stock_code AND len(a.words) = len(b.words)
)
SELECT code_a, code_b, words_a[places[1]] AS word_a, words_b[places[1]] AS word_b,
       len(own_a) AS buyers_a, len(own_b) AS buyers_b, len(list_intersect(own_a, own_b)) AS buyers_both
FROM pairs
WHERE len(places) = 1 AND places[1] < len(words_a)
