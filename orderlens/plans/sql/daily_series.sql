SELECT date, revenue FROM daily
