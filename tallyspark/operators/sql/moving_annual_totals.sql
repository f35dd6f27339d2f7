WITH months AS (
    SELECT strftime(m, '%Y-%m') AS last_month, strftime(m - INTERVAL 11 MONTH, '%Y-%m') AS first_month
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(invoice_date)) + INTERVAL 11 MONTH,
                                      date_trunc('month', max(invoice_date)), INTERVAL 1 MONTH)) AS m
        FROM clean_sales
    )
)
SELECT m.last_month, s.branch_group,
       CAST(sum(s.revenue) FILTER (WHERE NOT s.is_return) AS DECIMAL(28,2)) AS sales,
       CAST(abs(sum(s.revenue) FILTER (WHERE s.is_return)) AS DECIMAL(28,2)) AS returns,
       count(DISTINCT s.customer_id) AS active_customers,
       count(DISTINCT s.invoice_no) AS orders
FROM months m JOIN clean_sales s ON s.invoice_month BETWEEN m.first_month AND m.last_month
GROUP BY GROUPING SETS ((m.last_month, s.branch_group), (m.last_month))
