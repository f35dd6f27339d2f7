-- Purchase days followed by a longer silence than any gap before.
WITH days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS d FROM clean_sales WHERE NOT is_return),
gaps AS (
    SELECT a.customer_id, a.d, (SELECT min(b.d) FROM days b WHERE b.customer_id = a.customer_id AND b.d > a.d) AS next_day,
           a.d - lag(a.d) OVER (PARTITION BY a.customer_id ORDER BY a.d) AS gap
    FROM days a
),
longest AS (SELECT a.customer_id, a.d, any_value(a.next_day) AS next_day, max(b.gap) AS longest
            FROM gaps a JOIN gaps b ON a.customer_id = b.customer_id AND b.d <= a.d GROUP BY a.customer_id, a.d)
SELECT customer_id, d AS quiet_since, CAST(longest AS INTEGER) AS longest_gap_days,
       CAST(d + CAST(longest + 1 AS INTEGER) AS DATE) AS alert_day, next_day AS next_purchase
FROM longest
WHERE coalesce(next_day, (SELECT max(d) FROM days)) - d > longest
