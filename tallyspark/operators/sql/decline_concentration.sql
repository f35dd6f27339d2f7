-- Declining accounts, their total decline and the share of the worst twenty.
WITH d AS ({declining_accounts}),
t AS (
    SELECT CAST(count(*) AS BIGINT) AS accounts, CAST(-sum(change_value) AS DECIMAL(28,2)) AS total_decline FROM d
),
k AS (
    SELECT CAST(-sum(change_value) AS DECIMAL(28,2)) AS top_k_decline
    FROM (SELECT change_value FROM d ORDER BY change_value, customer_id LIMIT 20)
)
SELECT t.accounts, t.total_decline, k.top_k_decline,
       CASE WHEN t.total_decline <> 0 THEN
           CAST(sign(k.top_k_decline) * sign(t.total_decline)
                * ((2000 * abs(CAST(k.top_k_decline * 100 AS HUGEINT)) + abs(CAST(t.total_decline * 100 AS HUGEINT)))
                   // (2 * abs(CAST(t.total_decline * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1))
       END AS top_k_share_pct
FROM t, k
