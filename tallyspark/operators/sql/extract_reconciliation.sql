-- Declared against landed rows and units of each extract.
WITH ids AS (
    SELECT extract_id FROM extracts UNION SELECT extract_id FROM extract_manifests UNION SELECT extract_id FROM invoice_lines
),
declared AS (
    SELECT extract_id, sum(row_count) AS n, CASE WHEN count(*) = count(unit_total) THEN sum(unit_total) END AS units
    FROM extract_manifests GROUP BY extract_id
),
landed AS (SELECT extract_id, count(*) AS n, sum(quantity) AS units FROM invoice_lines GROUP BY extract_id)
SELECT i.extract_id, e.sheet_name, CAST(d.n AS BIGINT) AS declared_rows, coalesce(l.n, 0) AS landed_rows,
       CAST(coalesce(l.n, 0) - d.n AS BIGINT) AS row_gap, CAST(d.units AS BIGINT) AS declared_units,
       CAST(coalesce(l.units, 0) AS BIGINT) AS landed_units,
       CAST(coalesce(l.units, 0) - d.units AS BIGINT) AS unit_gap,
       coalesce(coalesce(l.n, 0) = d.n, false) AND coalesce(coalesce(l.units, 0) = d.units, true) AS reconciled
FROM ids i
LEFT JOIN declared d ON i.extract_id IS NOT DISTINCT FROM d.extract_id
LEFT JOIN landed l ON i.extract_id IS NOT DISTINCT FROM l.extract_id
LEFT JOIN extracts e ON i.extract_id = e.extract_id
