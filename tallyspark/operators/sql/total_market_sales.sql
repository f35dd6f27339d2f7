-- Monthly sales and returns with and without an account.
WITH lines AS (
    SELECT DISTINCT trim(invoice_no, {WS}) AS invoice_no, upper(trim(stock_code, {WS})) AS stock_code,
           upper(trim(description, {WS})) AS description, quantity, invoice_date, unit_price, customer_id,
           trim(country, {WS}) AS country
    FROM invoice_lines
),
sold AS (
    SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, customer_id IS NOT NULL AS known,
           coalesce(starts_with(invoice_no, 'C'), false) AS returned,
           CAST(round_even(quantity * CAST(unit_price AS DECIMAL(18,4)), 2) AS DECIMAL(18,2)) AS revenue
    FROM lines l
    WHERE unit_price > 0 AND NOT isnan(unit_price)
      AND NOT EXISTS (SELECT 1 FROM excluded_codes e
                      WHERE (e.match_kind = 'exact' AND l.stock_code = e.code)
                         OR (e.match_kind = 'prefix' AND starts_with(l.stock_code, e.code)))
),
months AS (
    SELECT invoice_month, coalesce(sum(revenue) FILTER (known AND NOT returned), 0) AS a,
           coalesce(sum(revenue) FILTER (NOT known AND NOT returned), 0) AS u,
           coalesce(sum(revenue) FILTER (known AND returned), 0) AS ar,
           coalesce(sum(revenue) FILTER (NOT known AND returned), 0) AS ur
    FROM sold GROUP BY invoice_month
)
SELECT invoice_month, CAST(a AS DECIMAL(28,2)) AS attributed_sales, CAST(u AS DECIMAL(28,2)) AS unattributed_sales,
       CAST(ar AS DECIMAL(28,2)) AS attributed_returns, CAST(ur AS DECIMAL(28,2)) AS unattributed_returns,
       CASE WHEN a + u <> 0 THEN CAST(round(CAST(u AS DOUBLE) * 100 / CAST(a + u AS DOUBLE), 1) AS DECIMAL(12,1)) END
           AS unattributed_pct
FROM months
