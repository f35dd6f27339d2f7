-- Net revenue per fine branch, flagged below 80000.
SELECT branch, max(branch_group) AS branch_group,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS net_revenue,
       sum(revenue) < 80000 AS is_small
FROM clean_sales
GROUP BY branch
ORDER BY branch
