SELECT date,
  [lag_7, lag_14, lag_30, rolling_mean_7, rolling_std_7, rolling_mean_14, rolling_mean_30, rolling_std_30,
   month_sin, month_cos, dayofweek_sin, dayofweek_cos, CAST(quarter AS DOUBLE), CAST(is_weekend AS DOUBLE),
   CAST(is_holiday AS DOUBLE), CAST(is_pre_holiday AS DOUBLE), CAST(is_post_holiday AS DOUBLE),
   CAST(days_to_month_end AS DOUBLE), CAST(week_of_year AS DOUBLE)] AS features,
  revenue AS label
FROM fm
