-- What each extract added to each month, by the first delivery of every line.
WITH arrivals AS (SELECT extract_id, row_number() OVER (ORDER BY exported_at, extract_id) AS arrival FROM extracts),
lines AS (
    SELECT trim(l.invoice_no, {WS}) AS invoice_no, upper(trim(l.stock_code, {WS})) AS stock_code,
           upper(trim(l.description, {WS})) AS description, l.quantity, l.invoice_date, l.unit_price, l.customer_id,
           trim(l.country, {WS}) AS country, min(a.arrival) AS arrival
    FROM invoice_lines l JOIN arrivals a ON l.extract_id = a.extract_id GROUP BY ALL
),
kept AS (
    SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, arrival,
           coalesce(starts_with(invoice_no, 'C'), false) AS returned,
           CAST(round_even(quantity * CAST(unit_price AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS revenue
    FROM lines l
    WHERE customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)
      AND NOT EXISTS (SELECT 1 FROM excluded_codes e
                      WHERE (e.match_kind = 'exact' AND l.stock_code = e.code)
                         OR (e.match_kind = 'prefix' AND starts_with(l.stock_code, e.code)))
),
added AS (
    SELECT invoice_month, arrival, count(*) AS n, coalesce(sum(revenue) FILTER (NOT returned), 0) AS s,
           coalesce(sum(revenue) FILTER (returned), 0) AS r
    FROM kept GROUP BY invoice_month, arrival
)
SELECT invoice_month, a.extract_id, n AS added_lines, CAST(s AS DECIMAL(28,2)) AS added_sales,
       CAST(r AS DECIMAL(28,2)) AS added_returns,
       CAST(sum(s + r) OVER (PARTITION BY invoice_month ORDER BY arrival) AS DECIMAL(28,2)) AS net_to_date
FROM added JOIN arrivals a USING (arrival)
