-- Each branch group's share of gross sales, net revenue and accounts.
WITH g AS (
    SELECT branch_group,
           sum(revenue) FILTER (WHERE NOT is_return) AS gross,
           sum(revenue) AS net,
           count(DISTINCT customer_id) AS accounts
    FROM clean_sales GROUP BY branch_group
),
t AS (
    SELECT sum(revenue) FILTER (WHERE NOT is_return) AS t_gross, sum(revenue) AS t_net,
           count(DISTINCT customer_id) AS t_accounts
    FROM clean_sales
)
SELECT branch_group,
       CASE WHEN t_gross <> 0 THEN CAST(sign(gross) * sign(t_gross)
            * ((2000 * abs(CAST(gross * 100 AS HUGEINT)) + abs(CAST(t_gross * 100 AS HUGEINT)))
               // (2 * abs(CAST(t_gross * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS gross_share_pct,
       CASE WHEN t_net <> 0 THEN CAST(sign(net) * sign(t_net)
            * ((2000 * abs(CAST(net * 100 AS HUGEINT)) + abs(CAST(t_net * 100 AS HUGEINT)))
               // (2 * abs(CAST(t_net * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS net_share_pct,
       CASE WHEN t_accounts <> 0 THEN CAST(((2000 * CAST(accounts AS HUGEINT) + t_accounts)
               // (2 * CAST(t_accounts AS HUGEINT))) / 10 AS DECIMAL(12,1)) END AS account_share_pct
FROM g, t
ORDER BY branch_group
