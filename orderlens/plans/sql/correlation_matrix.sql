SELECT 'lag_14' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_14 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(lag_14 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'lag_30' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_30 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(lag_30 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'lag_30' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_30 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(lag_30 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_7' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_7 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_7' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_7 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_7' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_7 AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_7' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_7 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_7 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_7' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_7 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_7 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_7' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_7 AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_7 AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_7' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_7 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_7 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_14' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_14' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_14' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_14' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_14' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_mean_30' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'rolling_std_30' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_sin' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'month_cos' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_sin' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'dayofweek_cos' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'quarter' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_weekend' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_holiday' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_pre_holiday' AS row_col, 'is_holiday' AS col_col, CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(is_holiday AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(is_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'is_holiday' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(is_holiday AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(is_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'is_post_holiday' AS row_col, 'is_pre_holiday' AS col_col, CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(is_pre_holiday AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(is_pre_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'is_holiday' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(is_holiday AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(is_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'is_pre_holiday' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(is_pre_holiday AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(is_pre_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'days_to_month_end' AS row_col, 'is_post_holiday' AS col_col, CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(is_post_holiday AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(is_post_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'is_holiday' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(is_holiday AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(is_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'is_pre_holiday' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(is_pre_holiday AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(is_pre_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'is_post_holiday' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(is_post_holiday AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(is_post_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'week_of_year' AS row_col, 'days_to_month_end' AS col_col, CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(days_to_month_end AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(days_to_month_end AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'lag_7' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(lag_7 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(lag_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'lag_14' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(lag_14 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(lag_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'lag_30' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(lag_30 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(lag_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'rolling_mean_7' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(rolling_mean_7 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(rolling_mean_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'rolling_std_7' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(rolling_std_7 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(rolling_std_7 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'rolling_mean_14' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(rolling_mean_14 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(rolling_mean_14 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'rolling_mean_30' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(rolling_mean_30 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(rolling_mean_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'rolling_std_30' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(rolling_std_30 AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(rolling_std_30 AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'month_sin' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(month_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(month_sin AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(month_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'month_cos' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(month_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(month_cos AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(month_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'dayofweek_sin' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(dayofweek_sin AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(dayofweek_sin AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'dayofweek_cos' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(dayofweek_cos AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(dayofweek_cos AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'quarter' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(quarter AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(quarter AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(quarter AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'is_weekend' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(is_weekend AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(is_weekend AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'is_holiday' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(is_holiday AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(is_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'is_pre_holiday' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(is_pre_holiday AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(is_pre_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'is_post_holiday' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(is_post_holiday AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(is_post_holiday AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'days_to_month_end' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(days_to_month_end AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(days_to_month_end AS DOUBLE))) END AS r FROM fm
UNION ALL
SELECT 'revenue' AS row_col, 'week_of_year' AS col_col, CASE WHEN stddev_samp(CAST(revenue AS DOUBLE)) > 0 AND stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 THEN covar_samp(CAST(revenue AS DOUBLE), CAST(week_of_year AS DOUBLE)) / (stddev_samp(CAST(revenue AS DOUBLE)) * stddev_samp(CAST(week_of_year AS DOUBLE))) END AS r FROM fm
