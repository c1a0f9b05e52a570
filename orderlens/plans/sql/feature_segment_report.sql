SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, r
FROM (
  SELECT * FROM (
    SELECT
    CASE WHEN stddev_samp(CAST(lag_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_7 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(lag_7 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS lag_7,
    CASE WHEN stddev_samp(CAST(lag_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_14 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(lag_14 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS lag_14,
    CASE WHEN stddev_samp(CAST(lag_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(lag_30 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(lag_30 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS lag_30,
    CASE WHEN stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_7 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_7 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS rolling_mean_7,
    CASE WHEN stddev_samp(CAST(rolling_std_7 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_7 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(rolling_std_7 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS rolling_std_7,
    CASE WHEN stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_14 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_14 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS rolling_mean_14,
    CASE WHEN stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_mean_30 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(rolling_mean_30 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS rolling_mean_30,
    CASE WHEN stddev_samp(CAST(rolling_std_30 AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(rolling_std_30 AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(rolling_std_30 AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS rolling_std_30,
    CASE WHEN stddev_samp(CAST(month_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(month_sin AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(month_sin AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS month_sin,
    CASE WHEN stddev_samp(CAST(month_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(month_cos AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(month_cos AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS month_cos,
    CASE WHEN stddev_samp(CAST(dayofweek_sin AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_sin AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(dayofweek_sin AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS dayofweek_sin,
    CASE WHEN stddev_samp(CAST(dayofweek_cos AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(dayofweek_cos AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(dayofweek_cos AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS dayofweek_cos,
    CASE WHEN stddev_samp(CAST(quarter AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(quarter AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(quarter AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS quarter,
    CASE WHEN stddev_samp(CAST(is_weekend AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(is_weekend AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(is_weekend AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS is_weekend,
    CASE WHEN stddev_samp(CAST(is_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(is_holiday AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(is_holiday AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS is_holiday,
    CASE WHEN stddev_samp(CAST(is_pre_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(is_pre_holiday AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(is_pre_holiday AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS is_pre_holiday,
    CASE WHEN stddev_samp(CAST(is_post_holiday AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(is_post_holiday AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(is_post_holiday AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS is_post_holiday,
    CASE WHEN stddev_samp(CAST(days_to_month_end AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(days_to_month_end AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(days_to_month_end AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS days_to_month_end,
    CASE WHEN stddev_samp(CAST(week_of_year AS DOUBLE)) > 0 AND stddev_samp(CAST(revenue AS DOUBLE)) > 0 THEN covar_samp(CAST(week_of_year AS DOUBLE), CAST(revenue AS DOUBLE)) / (stddev_samp(CAST(week_of_year AS DOUBLE)) * stddev_samp(CAST(revenue AS DOUBLE))) END AS week_of_year
    FROM fm
  ) UNPIVOT INCLUDE NULLS (r FOR feature IN (lag_7, lag_14, lag_30, rolling_mean_7, rolling_std_7, rolling_mean_14, rolling_mean_30, rolling_std_30, month_sin, month_cos, dayofweek_sin, dayofweek_cos, quarter, is_weekend, is_holiday, is_pre_holiday, is_post_holiday, days_to_month_end, week_of_year))
)
