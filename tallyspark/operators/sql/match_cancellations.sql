-- Each return line with the latest earlier sale of the same code to the same account.
WITH sales_lines AS (SELECT * FROM clean_sales WHERE NOT is_return),
qty AS (
    SELECT customer_id, stock_code, invoice_no, invoice_date,
           sum(sum(quantity)) OVER (PARTITION BY customer_id, stock_code, invoice_no ORDER BY invoice_date) AS sold_quantity
    FROM sales_lines GROUP BY customer_id, stock_code, invoice_no, invoice_date
),
entries AS (
    SELECT customer_id, stock_code, invoice_date AS sale_date, max(invoice_no) AS sale_invoice_no
    FROM (SELECT DISTINCT customer_id, stock_code, invoice_no, invoice_date FROM sales_lines)
    GROUP BY customer_id, stock_code, invoice_date
),
r AS (SELECT * FROM clean_sales WHERE is_return)
SELECT r.invoice_no AS return_invoice_no, r.stock_code, r.customer_id, r.invoice_date AS return_date,
       r.quantity AS returned_quantity, e.sale_invoice_no, e.sale_date, CAST(q.sold_quantity AS BIGINT) AS sold_quantity
FROM r
ASOF LEFT JOIN entries e
  ON r.customer_id = e.customer_id AND r.stock_code = e.stock_code AND r.invoice_date >= e.sale_date
LEFT JOIN qty q
  ON q.customer_id = e.customer_id AND q.stock_code = e.stock_code AND q.invoice_no = e.sale_invoice_no
 AND q.invoice_date = e.sale_date
