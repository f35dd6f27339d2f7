-- Products with a mean line price of at least 20 and fewer than 250 units.
WITH stats AS (
    SELECT stock_code, description,
           sum(quantity) AS units_sold,
           sum(revenue) AS revenue,
           sum(unit_price) AS price_sum,
           count(*) AS lines,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT invoice_no) AS orders
    FROM clean_sales
    WHERE NOT is_return
      AND regexp_matches(stock_code, '^[0-9]{5}')
      AND NOT coalesce(upper(description) LIKE '%ADJUST%' OR upper(description) LIKE '%CHARGE%'
                       OR upper(description) LIKE '%FEE%' OR upper(description) LIKE '%POSTAGE%'
                       OR upper(description) LIKE '%CARRIAGE%', false)
    GROUP BY stock_code, description
    HAVING sum(quantity) > 0 AND count(DISTINCT invoice_no) >= 5
)
SELECT stock_code, description,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(((200 * CAST(price_sum * 10000 AS HUGEINT) + 10000 * lines) // (20000 * lines)) / 100 AS DECIMAL(18,2)) AS avg_price,
       customers, orders
FROM stats
WHERE price_sum >= 20 * lines AND units_sold < 250
ORDER BY revenue DESC, stock_code, description
