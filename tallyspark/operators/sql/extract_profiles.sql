-- Each extract's size, gaps and repeats, and the values that no earlier extract had.
WITH places AS (
    SELECT extract_id, row_number() OVER (ORDER BY min(exported_at) NULLS LAST, extract_id) AS place
    FROM extracts GROUP BY extract_id
),
arrived AS (SELECT l.*, p.place FROM ({raw_lines}) l JOIN places p ON l.extract_id = p.extract_id),
first_lines AS (
    SELECT min(place) AS place FROM arrived
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
),
first_values AS (
    SELECT 'invoice' AS kind, min(place) AS place FROM arrived WHERE invoice_no IS NOT NULL GROUP BY invoice_no
    UNION ALL
    SELECT 'customer', min(place) FROM arrived WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'code', min(place) FROM arrived WHERE stock_code IS NOT NULL GROUP BY stock_code
    UNION ALL
    SELECT 'description', min(place) FROM arrived WHERE description IS NOT NULL GROUP BY description
    UNION ALL
    SELECT 'country', min(place) FROM arrived WHERE country IS NOT NULL GROUP BY country
)
SELECT a.extract_id,
       count(*) AS rows,
       count(*) - (SELECT count(*) FROM first_lines f WHERE f.place = a.place) AS repeated_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS no_customer_rows,
       count(*) FILTER (WHERE description IS NULL) AS no_description_rows,
       count(*) FILTER (WHERE unit_price <= 0) AS unpriced_rows,
       count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancellation_lines,
       (SELECT count(*) FROM first_values f WHERE f.place = a.place AND f.kind = 'invoice') AS new_invoices,
       (SELECT count(*) FROM first_values f WHERE f.place = a.place AND f.kind = 'customer') AS new_customers,
       (SELECT count(*) FROM first_values f WHERE f.place = a.place AND f.kind = 'code') AS new_stock_codes,
       (SELECT count(*) FROM first_values f WHERE f.place = a.place AND f.kind = 'description') AS new_descriptions,
       (SELECT count(*) FROM first_values f WHERE f.place = a.place AND f.kind = 'country') AS new_countries
FROM arrived a
GROUP BY a.extract_id, a.place
