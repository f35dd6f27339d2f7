-- Accounts whose branch groups differ between the years, by the country they had moved to.
WITH placed AS (
    SELECT s.customer_id, s.revenue, s.invoice_date >= TIMESTAMP '2010-12-01' AS y2,
           coalesce((SELECT trim(m.country, {WS}) FROM account_moves m
                     WHERE m.customer_id = s.customer_id AND m.moved_at <= s.invoice_date
                     ORDER BY m.moved_at DESC, m.move_id DESC LIMIT 1), s.country) AS country
    FROM clean_sales s WHERE NOT s.is_return
),
branched AS (
    SELECT p.*, CASE WHEN p.country = 'United Kingdom' AND customer_id % 2 = 0 THEN 'UK North'
                     WHEN p.country = 'United Kingdom' THEN 'UK South' ELSE coalesce(c.branch, 'Other') END AS branch
    FROM placed p LEFT JOIN country_branches c ON p.country = c.country
),
grouped AS (
    SELECT customer_id, y2, revenue,
           coalesce(g.branch_group, CASE WHEN b.branch = 'UK North' THEN 'UK North' END, 'International') AS branch_group
    FROM branched b
    LEFT JOIN (SELECT branch, max(branch_group) AS branch_group FROM country_branches GROUP BY branch) g ON b.branch = g.branch
),
sums AS (
    SELECT customer_id, branch_group, coalesce(sum(revenue) FILTER (NOT y2), 0) AS r1,
           coalesce(sum(revenue) FILTER (y2), 0) AS r2, bool_or(NOT y2) AS in1, bool_or(y2) AS in2
    FROM grouped GROUP BY customer_id, branch_group
),
accounts AS (
    SELECT customer_id, list_sort(list(branch_group) FILTER (in1)) AS y1_groups,
           list_sort(list(branch_group) FILTER (in2)) AS y2_groups,
           coalesce(list_sort(list(branch_group) FILTER (r1 > 1000 AND r2 < r1 * 0.7)), []) AS declining_groups
    FROM sums GROUP BY customer_id
)
SELECT customer_id, y1_groups, y2_groups,
       customer_id IN (SELECT customer_id FROM ({declining_accounts})) AS is_declining, declining_groups
FROM accounts WHERE y1_groups <> y2_groups
