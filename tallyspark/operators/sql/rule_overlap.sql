-- Per cleaning rule: raw violations, those removed by an earlier step, those removed here.
WITH t AS ({tagged_lines}),
f AS (
    SELECT *,
           customer_id IS NULL AS v_nc,
           EXISTS (
               SELECT 1 FROM excluded_codes e
               WHERE (e.match_kind = 'exact' AND t.stock_code = e.code)
                  OR (e.match_kind = 'prefix' AND starts_with(t.stock_code, e.code))
           ) AS v_np,
           NOT coalesce(unit_price > 0, false) AS v_bp
    FROM t
),
s AS (
    SELECT coalesce(sum(copies - 1), 0) AS dup,
           coalesce(sum(copies) FILTER (WHERE v_nc), 0) AS nc_v, count(*) FILTER (WHERE rule = 'no_customer') AS nc_h,
           coalesce(sum(copies) FILTER (WHERE v_np), 0) AS np_v, count(*) FILTER (WHERE rule = 'non_product') AS np_h,
           coalesce(sum(copies) FILTER (WHERE v_bp), 0) AS bp_v, count(*) FILTER (WHERE rule = 'bad_price') AS bp_h
    FROM f
)
SELECT rule, CAST(step AS INTEGER) AS step, CAST(v AS BIGINT) AS raw_violations,
       CAST(v - h AS BIGINT) AS removed_earlier, CAST(h AS BIGINT) AS removed_here
FROM (
    SELECT 'duplicate' AS rule, 1 AS step, dup AS v, dup AS h FROM s
    UNION ALL SELECT 'no_customer', 2, nc_v, nc_h FROM s
    UNION ALL SELECT 'non_product', 3, np_v, np_h FROM s
    UNION ALL SELECT 'bad_price', 4, bp_v, bp_h FROM s
)
ORDER BY step
