SELECT CAST(month(date) AS INTEGER) AS month, avg(revenue) AS mean_revenue FROM daily GROUP BY 1
