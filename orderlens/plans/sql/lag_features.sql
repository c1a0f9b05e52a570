SELECT date, revenue, lag_7, lag_14, lag_30 FROM feat_all
