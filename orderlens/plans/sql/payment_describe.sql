SELECT CAST(count(payment_value) AS BIGINT) AS n, CAST(sum(payment_value) AS DOUBLE) / count(payment_value) AS mean,
       stddev_samp(CAST(payment_value AS DOUBLE)) AS std, CAST(min(payment_value) AS DOUBLE) AS min,
       quantile_cont(CAST(payment_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(payment_value AS DOUBLE), 0.75) AS p75, CAST(max(payment_value) AS DOUBLE) AS max
FROM master
