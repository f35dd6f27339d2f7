-- Stripped country values that match no branch rule.
SELECT country, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT trim(country, {WS}) AS country, customer_id FROM invoice_lines)
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_branches WHERE country IS NOT NULL)
GROUP BY country
ORDER BY lines DESC, country
