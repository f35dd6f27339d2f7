-- Product pairs on at least five common orders, with their lift.
WITH lines AS (
    SELECT DISTINCT invoice_no, stock_code FROM clean_sales
    WHERE NOT is_return AND invoice_no IS NOT NULL AND regexp_matches(stock_code, '^[0-9]{5}')
      AND NOT coalesce(regexp_matches(upper(description), 'ADJUST|CHARGE|FEE|POSTAGE|CARRIAGE'), false)
),
counts AS (SELECT stock_code, count(*) AS n FROM lines GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS n
    FROM lines a JOIN lines b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL HAVING count(*) >= 5
)
SELECT code_a, code_b, a.n AS orders_a, b.n AS orders_b, p.n AS orders_both,
       CAST(p.n * (SELECT count(DISTINCT invoice_no) FROM lines) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN counts a ON a.stock_code = code_a JOIN counts b ON b.stock_code = code_b
