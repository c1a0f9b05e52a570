SELECT fold, CAST(count(*) FILTER (WHERE role = 'train') AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE role = 'test') AS BIGINT) AS test_rows,
       avg(abs(revenue - lag_7)) FILTER (WHERE role = 'test') AS MAE,
       sqrt(avg((revenue - lag_7) ^ 2) FILTER (WHERE role = 'test')) AS RMSE,
       100 * avg(abs((revenue - lag_7) / (revenue + 1e-8))) FILTER (WHERE role = 'test') AS MAPE
FROM folds GROUP BY fold
