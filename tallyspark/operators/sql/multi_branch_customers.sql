-- Accounts whose clean lines fall into two or more branch groups.
SELECT customer_id, CAST(count(DISTINCT branch_group) AS BIGINT) AS groups,
       list_sort(list(DISTINCT branch_group)) AS branch_groups,
       CAST(count(*) AS BIGINT) AS lines
FROM clean_sales
GROUP BY customer_id
HAVING count(DISTINCT branch_group) >= 2
ORDER BY customer_id
