-- Per declining account and product: revenue of both years and what became of it.
WITH declining AS ({declining_accounts})
SELECT customer_id, stock_code, max(description) AS description,
       CAST(coalesce(sum(revenue) FILTER (invoice_date < TIMESTAMP '2010-12-01'), 0) AS DECIMAL(28,2)) AS y1_revenue,
       CAST(coalesce(sum(revenue) FILTER (invoice_date >= TIMESTAMP '2010-12-01'), 0) AS DECIMAL(28,2)) AS y2_revenue,
       CAST(coalesce(sum(revenue) FILTER (invoice_date >= TIMESTAMP '2010-12-01'), 0)
            - coalesce(sum(revenue) FILTER (invoice_date < TIMESTAMP '2010-12-01'), 0) AS DECIMAL(28,2)) AS change_value,
       CASE WHEN max(invoice_date) < TIMESTAMP '2010-12-01' THEN 'stopped'
            WHEN min(invoice_date) >= TIMESTAMP '2010-12-01' THEN 'new'
            WHEN coalesce(sum(revenue) FILTER (invoice_date >= TIMESTAMP '2010-12-01'), 0)
                 < coalesce(sum(revenue) FILTER (invoice_date < TIMESTAMP '2010-12-01'), 0) THEN 'less'
            ELSE 'kept' END AS outcome
FROM clean_sales
WHERE NOT is_return AND customer_id IN (SELECT customer_id FROM declining)
GROUP BY customer_id, stock_code
