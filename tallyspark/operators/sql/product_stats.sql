-- Merchandise products with positive units and at least five orders.
SELECT stock_code, description,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_price,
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
