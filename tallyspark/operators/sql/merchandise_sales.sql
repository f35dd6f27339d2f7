-- Non-return merchandise lines: code starts with five digits, no fee or charge words.
SELECT *
FROM clean_sales
WHERE NOT is_return
  AND regexp_matches(stock_code, '^[0-9]{5}')
  AND NOT coalesce(upper(description) LIKE '%ADJUST%' OR upper(description) LIKE '%CHARGE%'
                   OR upper(description) LIKE '%FEE%' OR upper(description) LIKE '%POSTAGE%'
                   OR upper(description) LIKE '%CARRIAGE%', false)
