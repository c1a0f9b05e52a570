SELECT date, is_holiday, is_pre_holiday, is_post_holiday FROM feat_all
