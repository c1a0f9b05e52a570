SELECT month, CAST(rev AS DOUBLE) AS revenue FROM (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(payment_value) AS rev FROM master GROUP BY 1
) ORDER BY rev DESC, month LIMIT 1
