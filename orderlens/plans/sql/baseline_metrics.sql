SELECT CAST(count(*) AS BIGINT) AS rows, avg(abs(revenue - lag_7)) AS MAE, sqrt(avg((revenue - lag_7) ^ 2)) AS RMSE,
       100 * avg(abs((revenue - lag_7) / (revenue + 1e-8))) AS MAPE
FROM fm
