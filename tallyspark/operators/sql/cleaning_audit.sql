-- Control totals of the cleaning job.
WITH tagged AS ({tagged_lines}),
kept AS (SELECT * FROM tagged WHERE rule IS NULL),
canon AS ({canonical_descriptions}),
multi AS (
    SELECT count(*) AS n FROM (
        SELECT stock_code FROM kept
        WHERE stock_code IS NOT NULL AND description IS NOT NULL
        GROUP BY stock_code HAVING count(DISTINCT description) > 1
    )
),
standardised AS (
    SELECT count(*) AS n
    FROM kept k JOIN canon c ON k.stock_code = c.stock_code
    WHERE k.description IS DISTINCT FROM c.description
),
removals AS (
    SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS raw_rows,
           CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates_removed,
           CAST(count(*) FILTER (WHERE rule = 'no_customer') AS BIGINT) AS no_customer_id_removed,
           CAST(count(*) FILTER (WHERE rule = 'non_product') AS BIGINT) AS non_product_removed,
           CAST(count(*) FILTER (WHERE rule = 'bad_price') AS BIGINT) AS bad_price_removed
    FROM tagged
),
totals AS (
    SELECT CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS return_lines,
           CAST(count(*) AS BIGINT) AS clean_rows,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
           CAST(count(DISTINCT stock_code) AS BIGINT) AS unique_products,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS unique_invoices,
           CAST(count(DISTINCT branch_group) AS BIGINT) AS branch_groups,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(min(invoice_date) AS DATE) AS date_from,
           CAST(max(invoice_date) AS DATE) AS date_to
    FROM clean_sales
)
SELECT r.raw_rows, r.duplicates_removed, r.no_customer_id_removed, r.non_product_removed, r.bad_price_removed,
       CAST((SELECT n FROM multi) AS BIGINT) AS codes_with_multiple_desc,
       CAST((SELECT n FROM standardised) AS BIGINT) AS descriptions_standardised,
       t.return_lines, t.clean_rows, t.unique_customers, t.unique_products, t.unique_invoices, t.branch_groups,
       t.total_revenue, t.date_from, t.date_to,
       CASE WHEN r.raw_rows > 0 THEN
           CAST(((2000 * CAST(r.raw_rows - t.clean_rows AS HUGEINT) + r.raw_rows) // (2 * CAST(r.raw_rows AS HUGEINT))) / 10 AS DECIMAL(5,1))
       END AS removed_pct
FROM removals r, totals t
