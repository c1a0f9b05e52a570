SELECT CAST(count(*) FILTER (WHERE i < n - 90) AS BIGINT) AS train_rows, CAST(count(*) FILTER (WHERE i >= n - 90) AS BIGINT) AS test_rows,
       avg(abs(revenue - lag_7)) FILTER (WHERE i >= n - 90) AS MAE,
       sqrt(avg((revenue - lag_7) ^ 2) FILTER (WHERE i >= n - 90)) AS RMSE,
       100 * avg(abs((revenue - lag_7) / (revenue + 1e-8))) FILTER (WHERE i >= n - 90) AS MAPE
FROM fm_num
