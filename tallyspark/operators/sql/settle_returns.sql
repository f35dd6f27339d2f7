-- Units that an account holds of a product are numbered from the bottom of a pile.  A
-- return that takes a unit of some number takes back the last sale that had put one there.
WITH moved AS (
    SELECT customer_id, stock_code, is_return, invoice_no, unit_price, quantity,
           row_number() OVER pile AS step,
           sum(quantity) OVER (pile ROWS UNBOUNDED PRECEDING) AS held
    FROM clean_sales
    WHERE (is_return AND quantity < 0) OR (NOT is_return AND quantity > 0)
    WINDOW pile AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date, is_return, invoice_no, unit_price, quantity)
),
unit_moves AS (
    SELECT *, unnest(range(CAST(least(held, held - quantity) AS BIGINT), CAST(greatest(held, held - quantity) AS BIGINT))) AS place
    FROM moved
    WHERE (customer_id, stock_code) IN (SELECT (customer_id, stock_code) FROM moved WHERE is_return)
),
matched AS (
    SELECT *, lag(invoice_no) OVER own AS sale_invoice_no, lag(unit_price) OVER own AS sale_price
    FROM unit_moves
    WINDOW own AS (PARTITION BY customer_id, stock_code, place ORDER BY step)
)
SELECT invoice_no AS return_invoice_no, customer_id, stock_code, sale_invoice_no,
       count(*) AS units, CAST(round(sum(sale_price), 2) AS DECIMAL(28,2)) AS sale_value
FROM matched
WHERE is_return
GROUP BY ALL
