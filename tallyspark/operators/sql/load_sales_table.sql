-- Control totals of the published sales table.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM clean_sales
