-- The clean sales table: kept lines with canonical descriptions, return flag,
-- line revenue (half to even), month and branch.
WITH kept AS ({kept_lines}),
canonical AS ({canonical_descriptions}),
branch_groups AS (
    SELECT branch, max(branch_group) AS branch_group FROM country_branches GROUP BY branch
),
priced AS (
    SELECT
        k.invoice_no,
        k.stock_code,
        CASE WHEN k.stock_code IS NULL THEN k.description ELSE c.description END AS description,
        k.quantity,
        k.invoice_date,
        CAST(k.unit_price AS DECIMAL(18,4)) AS unit_price,
        k.customer_id,
        k.country,
        coalesce(starts_with(k.invoice_no, 'C'), false) AS is_return,
        CAST(round_even(k.quantity * CAST(k.unit_price AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS revenue,
        strftime(k.invoice_date, '%Y-%m') AS invoice_month,
        CASE
            WHEN k.country = 'United Kingdom' AND k.customer_id % 2 = 0 THEN 'UK North'
            WHEN k.country = 'United Kingdom' THEN 'UK South'
            ELSE coalesce(cb.branch, 'Other')
        END AS branch
    FROM kept k
    LEFT JOIN canonical c ON k.stock_code = c.stock_code
    LEFT JOIN country_branches cb ON k.country = cb.country
)
SELECT p.*,
       coalesce(bg.branch_group, CASE WHEN p.branch = 'UK North' THEN 'UK North' END, 'International') AS branch_group
FROM priced p
LEFT JOIN branch_groups bg ON p.branch = bg.branch
