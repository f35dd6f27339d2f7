-- Headline figures of the clean sales table.
SELECT
    count(*) AS total_lines,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products,
    CAST(sum(revenue) AS DECIMAL(28,2)) AS net_revenue,
    CAST(sum(revenue) FILTER (WHERE is_return) AS DECIMAL(28,2)) AS returns_value,
    CAST(sum(revenue) FILTER (WHERE NOT is_return) AS DECIMAL(28,2)) AS sales_value,
    CAST(min(invoice_date) AS DATE) AS from_date,
    CAST(max(invoice_date) AS DATE) AS to_date
FROM clean_sales
