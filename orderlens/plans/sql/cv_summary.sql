SELECT avg(MAE) AS mean_MAE, stddev_pop(MAE) AS std_MAE, avg(RMSE) AS mean_RMSE, stddev_pop(RMSE) AS std_RMSE,
       avg(MAPE) AS mean_MAPE, stddev_pop(MAPE) AS std_MAPE
FROM (
  SELECT fold, avg(abs(revenue - lag_7)) AS MAE, sqrt(avg((revenue - lag_7) ^ 2)) AS RMSE,
         100 * avg(abs((revenue - lag_7) / (revenue + 1e-8))) AS MAPE
  FROM folds WHERE role = 'test' GROUP BY fold
)
