SELECT dayofweek, hour, CAST(sum(payment_value) AS DOUBLE) AS revenue,
       CAST(sum(payment_value) AS DOUBLE) / 1000000.0 AS revenue_millions
FROM master GROUP BY dayofweek, hour
