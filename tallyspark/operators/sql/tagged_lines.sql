-- Distinct normalised lines with their copy count and the first rule that removes them.
WITH g AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
           count(*) AS copies
    FROM ({normalized_lines})
    GROUP BY ALL
)
SELECT g.*,
       CASE
           WHEN g.customer_id IS NULL THEN 'no_customer'
           WHEN EXISTS (
               SELECT 1 FROM excluded_codes e
               WHERE (e.match_kind = 'exact' AND g.stock_code = e.code)
                  OR (e.match_kind = 'prefix' AND starts_with(g.stock_code, e.code))
           ) THEN 'non_product'
           WHEN NOT coalesce(g.unit_price > 0, false) THEN 'bad_price'
       END AS rule
FROM g
