SELECT date, revenue, rolling_mean_7, rolling_std_7, rolling_mean_14, rolling_std_14, rolling_mean_30, rolling_std_30 FROM feat_all
