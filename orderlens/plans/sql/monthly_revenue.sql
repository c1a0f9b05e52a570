SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(payment_value) AS DOUBLE) AS revenue FROM master GROUP BY 1
