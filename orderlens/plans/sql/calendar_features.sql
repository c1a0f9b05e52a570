SELECT date, month, quarter, dayofweek, day, is_weekend, days_to_month_end, week_of_year,
       month_sin, month_cos, dayofweek_sin, dayofweek_cos
FROM feat_all
