-- Sales of each account against the median prices of the same products and months.
WITH sold AS (SELECT * FROM clean_sales WHERE NOT is_return),
usual AS (
    SELECT stock_code, invoice_month, CAST(median(CAST(unit_price AS DOUBLE)) AS DECIMAL(19,5)) AS price
    FROM sold GROUP BY ALL
),
accounts AS (
    SELECT customer_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS sales,
           CAST(round(sum(quantity * price), 2) AS DECIMAL(28,2)) AS at_usual_price
    FROM sold JOIN usual USING (stock_code, invoice_month)
    GROUP BY customer_id
)
SELECT customer_id, sales, at_usual_price, CAST(sales - at_usual_price AS DECIMAL(28,2)) AS difference,
       CASE WHEN at_usual_price <> 0 THEN
           CAST(sign(sales - at_usual_price) * ((2000 * abs(CAST((sales - at_usual_price) * 100 AS HUGEINT)) + CAST(at_usual_price * 100 AS HUGEINT))
                // (2 * CAST(at_usual_price * 100 AS HUGEINT))) / 10 AS DECIMAL(12,1)) END AS difference_pct
FROM accounts
