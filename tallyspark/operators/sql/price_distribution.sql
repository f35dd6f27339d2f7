-- Median and 90th percentile of product mean price.
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(quantile_cont(avg_price, 0.5) AS DOUBLE) AS median_price,
       CAST(quantile_cont(avg_price, 0.9) AS DOUBLE) AS p90_price
FROM ({product_stats})
